WITH originals AS (
    SELECT * FROM complete_orders
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY src_pos DESC) = 1
), states AS (
    SELECT order_date, total, false AS is_current FROM originals
    UNION ALL
    SELECT order_placed_at::DATE, total, true FROM fact_orders_upsert
)
SELECT order_date,
       count(*) FILTER (is_current) AS orders,
       sum(total) FILTER (is_current)::DECIMAL(20, 2) AS revenue,
       avg(total) FILTER (is_current) AS aov,
       count(*) FILTER (NOT is_current) AS orders_before,
       sum(total) FILTER (NOT is_current)::DECIMAL(20, 2) AS revenue_before
FROM states
GROUP BY ALL
