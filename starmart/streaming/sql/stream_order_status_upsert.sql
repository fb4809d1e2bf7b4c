WITH statuses AS (
    SELECT order_status, count(*) AS orders, sum(total)::DECIMAL(20, 2) AS revenue,
           sum(count(*)) OVER () AS everything
    FROM fact_orders_upsert
    GROUP BY order_status
)
SELECT order_status, orders, revenue,
       (((20000 * orders + everything) // (2 * everything))::INTEGER * 0.01)::DECIMAL(5, 2) AS pct
FROM statuses
