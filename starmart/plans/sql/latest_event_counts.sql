SELECT * FROM event_funnel ORDER BY event_date DESC NULLS FIRST, event_name LIMIT 50
