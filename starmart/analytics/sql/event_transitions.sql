WITH steps AS (
    SELECT event_name AS from_event, lead(event_name) OVER visit AS to_event,
           epoch_us(lead(event_time) OVER visit) - epoch_us(event_time) AS micros
    FROM session_events
    WHERE event_name IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id, sessionid ORDER BY step)
)
SELECT from_event, to_event, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_event) AS "share",
       avg(micros) / 1e6 AS avg_seconds
FROM steps
GROUP BY from_event, to_event
