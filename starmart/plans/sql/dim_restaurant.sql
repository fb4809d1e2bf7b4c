SELECT restaurant_id, restaurant_name, subzone, city
FROM typed_orders
WHERE NOT is_update AND restaurant_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY restaurant_id ORDER BY restaurant_name, src_pos) = 1
