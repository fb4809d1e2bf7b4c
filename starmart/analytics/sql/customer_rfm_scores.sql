WITH customers AS (
    SELECT customer_id,
           (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
           count(*) AS orders, coalesce(sum(total), 0)::DECIMAL(20, 2) AS revenue
    FROM complete_orders
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER
           AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM customers
