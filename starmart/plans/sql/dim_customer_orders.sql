SELECT DISTINCT customer_id FROM typed_orders WHERE NOT is_update AND customer_id IS NOT NULL
