WITH paths AS (
    SELECT min(event_time)::DATE AS session_date,
           string_agg(CASE event_name WHEN 'product_view' THEN 'v' WHEN 'add_to_cart' THEN 'c'
                                      WHEN 'purchase' THEN 'p' END, '' ORDER BY step) AS path
    FROM session_events
    GROUP BY user_id, sessionid
)
SELECT session_date, count(*) AS sessions, count(*) FILTER (path LIKE '%v%') AS viewed,
       count(*) FILTER (path LIKE '%v%c%') AS carted,
       count(*) FILTER (path LIKE '%v%c%p%') AS purchased,
       purchased / nullif(viewed, 0) AS "conversion"
FROM paths
GROUP BY session_date
