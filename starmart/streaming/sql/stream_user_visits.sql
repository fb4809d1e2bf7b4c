WITH gaps AS (
    SELECT *, event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time)
                           + INTERVAL 30 MINUTE AS opens
    FROM typed_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS visit
    FROM gaps
)
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
       count(*) FILTER (event_name = 'purchase') AS purchases
FROM numbered
GROUP BY user_id, visit
