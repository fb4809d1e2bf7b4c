WITH uses AS (
    SELECT 'dim_restaurant' AS dimension, restaurant_id AS key_value, export_date,
           is_complete AS is_fact
    FROM typed_orders WHERE NOT is_update
    UNION ALL
    SELECT 'dim_customer_orders', customer_id[5:], export_date, is_complete
    FROM typed_orders WHERE NOT is_update
    UNION ALL
    SELECT 'dim_user', user_id, export_date, true FROM typed_events
    UNION ALL
    SELECT 'dim_reviewer', user_id, export_date, true FROM kept_reviews
)
SELECT dimension, key_value, count(*) FILTER (is_fact) AS fact_rows
FROM uses
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING min(export_date) >= DATE '2024-03-01' AND bool_or(is_fact)
