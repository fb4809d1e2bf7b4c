WITH found AS (
    SELECT 'time' AS lookup, * FROM fact_orders
    WHERE order_placed_at::DATE BETWEEN DATE '2024-02-26' AND DATE '2024-03-03'
    UNION ALL
    SELECT 'restaurant', * FROM fact_orders WHERE restaurant_id = (
        SELECT restaurant_id FROM fact_orders GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    SELECT 'customer', * FROM fact_orders WHERE customer_id = (
        SELECT customer_id FROM fact_orders GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
    UNION ALL
    SELECT 'status', * FROM fact_orders WHERE order_status = 'Rejected'
)
SELECT lookup, order_id, restaurant_id, customer_id, order_placed_at, order_status, total FROM found
