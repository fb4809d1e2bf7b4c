SELECT * FROM event_funnel
