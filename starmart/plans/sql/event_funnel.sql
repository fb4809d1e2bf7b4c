SELECT event_name, event_time::DATE AS event_date, count(*) AS events
FROM typed_events
GROUP BY ALL
ORDER BY event_date, event_name
