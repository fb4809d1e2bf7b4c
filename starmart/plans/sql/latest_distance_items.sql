SELECT * FROM distance_items_dist ORDER BY order_date DESC, distance_km, items_count, total LIMIT 20
