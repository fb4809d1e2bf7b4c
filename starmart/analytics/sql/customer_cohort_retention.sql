WITH cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month,
           count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM complete_orders
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS months_since,
       count(DISTINCT customer_id) AS customers, cohort_size,
       ((20000 * customers + cohort_size) // (2 * cohort_size) * 0.01)::DECIMAL(5, 2)
           AS retention_pct,
       sum(total)::DECIMAL(20, 2) AS revenue
FROM complete_orders JOIN cohorts USING (customer_id)
GROUP BY cohort_month, months_since, cohort_size
