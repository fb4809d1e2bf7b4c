WITH statuses AS (
    SELECT order_status, count(*) AS orders, sum(count(*)) OVER () AS everything
    FROM complete_orders
    GROUP BY order_status
)
SELECT order_status, orders,
       (((20000 * orders + everything) // (2 * everything))::INTEGER * 0.01)::DECIMAL(5, 2) AS pct
FROM statuses
ORDER BY orders DESC, order_status
