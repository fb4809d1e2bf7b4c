SELECT order_date, distance_km, items_count, total FROM located_orders WHERE distance_km IS NOT NULL
