WITH bought AS (
    SELECT user_id, productid, event_time AS bought_at FROM product_events
    WHERE event_name = 'purchase'
)
SELECT e.productid,
       count(*) FILTER (event_name = 'product_view') AS "views",
       count(*) FILTER (event_name = 'add_to_cart') AS carts,
       count(*) FILTER (
           event_name = 'add_to_cart' AND (bought_at <= event_time + INTERVAL 24 HOUR) IS NOT TRUE
       ) AS abandoned_carts,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       count(DISTINCT e.user_id) FILTER (event_name = 'purchase') AS buyers,
       sum(amount) FILTER (event_name = 'purchase')::DECIMAL(20, 2) AS revenue
FROM product_events e ASOF LEFT JOIN bought b
    ON e.user_id = b.user_id AND e.productid = b.productid AND event_time <= bought_at
GROUP BY ALL
