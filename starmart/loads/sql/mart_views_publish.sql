SELECT 'v_orders_base' AS "view", count(*) AS "count" FROM orders_base
UNION ALL SELECT 'v_revenue_daily', count(*) FROM revenue_daily
UNION ALL SELECT 'v_revenue_by_area', count(*) FROM revenue_by_area
UNION ALL SELECT 'v_order_status_ratio', count(*) FROM order_status_ratio
UNION ALL SELECT 'v_distance_items_dist', count(*) FROM distance_items_dist
UNION ALL SELECT 'v_event_funnel', count(*) FROM event_funnel
UNION ALL SELECT 'v_reviews_summary', count(*) FROM reviews_summary
UNION ALL SELECT 'v_top_restaurants', count(*) FROM top_restaurants
