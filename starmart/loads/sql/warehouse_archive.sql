WITH aged_orders AS (
    SELECT *, order_placed_at < '2024-01-01' AS is_old FROM fact_orders
), aged_events AS (
    SELECT *, coalesce(event_time < '2024-01-01', false) AS is_old FROM typed_events
), aged_reviews AS (
    SELECT *, coalesce(seconds < epoch(DATE '2024-01-01'), false) AS is_old FROM kept_reviews
), fates(table_name, stays, goes, amount) AS (
    SELECT 'fact_orders', NOT is_old, is_old, total FROM aged_orders
    UNION ALL SELECT 'fact_app_events', NOT is_old, is_old, amount FROM aged_events
    UNION ALL SELECT 'fact_reviews', NOT is_old, is_old, NULL FROM aged_reviews
    UNION ALL SELECT 'dim_user', NOT bool_and(is_old), bool_or(is_old), NULL
        FROM aged_events GROUP BY user_id
    UNION ALL SELECT 'dim_reviewer', NOT bool_and(is_old), bool_or(is_old), NULL
        FROM aged_reviews GROUP BY reviewer_id
    UNION ALL SELECT 'dim_restaurant', bool_and(is_old) IS NOT TRUE, bool_or(is_old), NULL
        FROM dim_restaurant LEFT JOIN aged_orders USING (restaurant_id) GROUP BY restaurant_id
    UNION ALL SELECT 'dim_customer_orders', bool_and(is_old) IS NOT TRUE, bool_or(is_old), NULL
        FROM dim_customer_orders LEFT JOIN aged_orders USING (customer_id) GROUP BY customer_id
    UNION ALL SELECT 'dim_time', bool_and(is_old) IS NOT TRUE, bool_or(is_old), NULL
        FROM dim_time LEFT JOIN aged_orders USING (order_placed_at) GROUP BY time_key
)
SELECT table_name, count(stays) AS rows_before,
    count(*) FILTER (stays) AS rows_kept, count(*) FILTER (goes) AS rows_archived,
    (sum(amount) FILTER (stays))::DECIMAL(20, 2) AS amount_kept,
    (sum(amount) FILTER (goes))::DECIMAL(20, 2) AS amount_archived
FROM (
    SELECT unnest([
        'fact_orders', 'dim_restaurant', 'dim_customer_orders', 'dim_time',
        'fact_app_events', 'dim_user', 'fact_reviews', 'dim_reviewer'
    ]) AS table_name
) LEFT JOIN fates USING (table_name)
GROUP BY table_name
