WITH candidates AS (
    SELECT 'fact_orders' AS table_name, order_id AS key_value FROM order_texts
    UNION ALL
    SELECT 'dim_restaurant', restaurant_id
    FROM (SELECT DISTINCT restaurant_id, restaurant_name, subzone, city FROM typed_orders)
    UNION ALL
    SELECT DISTINCT 'dim_customer_orders', customer_id FROM order_texts
)
SELECT table_name, key_value,
       if(key_value IS NULL, 'null_key', 'repeated_key') AS problem, count(*) AS row_count
FROM candidates
GROUP BY table_name, key_value
HAVING key_value IS NULL OR count(*) > 1
