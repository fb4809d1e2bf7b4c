WITH fitting AS (
    SELECT * FROM typed_orders WHERE NOT is_update OR src_pos NOT IN (
        SELECT record_pos FROM type_bound_violations WHERE source_table = 'raw_order_updates')
), members(table_name, member, is_update) AS (
    SELECT 'dim_restaurant', restaurant_id, is_update FROM fitting
    WHERE restaurant_id IS NOT NULL
    UNION ALL
    SELECT 'dim_customer_orders', customer_id, is_update FROM fitting
    WHERE customer_id IS NOT NULL
    UNION ALL
    SELECT 'dim_time', coalesce(order_placed_at::VARCHAR, 'unreadable'), is_update FROM fitting
    UNION ALL
    SELECT 'fact_orders', order_id, is_update FROM fitting WHERE is_complete
    UNION ALL
    SELECT unnest(['dim_restaurant', 'dim_customer_orders', 'dim_time', 'fact_orders']), NULL, NULL
)
SELECT table_name, count(DISTINCT member) FILTER (NOT is_update) AS rows_before,
       count(DISTINCT member) AS rows_after
FROM members
GROUP BY ALL
