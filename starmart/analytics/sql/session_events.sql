SELECT *, row_number() OVER (PARTITION BY user_id, sessionid ORDER BY event_time, src_pos) AS step
FROM typed_events
WHERE user_id IS NOT NULL AND sessionid IS NOT NULL AND event_time IS NOT NULL
