SELECT user_id, sessionid, min(event_time) AS started_at, max(event_time) AS ended_at,
       count(*) AS events, count(DISTINCT productid) AS products,
       first(event_name ORDER BY step) AS first_event, last(event_name ORDER BY step) AS last_event,
       sum(amount) FILTER (event_name = 'purchase')::DECIMAL(20, 2) AS amount
FROM session_events
GROUP BY user_id, sessionid
