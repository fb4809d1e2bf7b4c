SELECT * FROM typed_events
WHERE user_id IS NOT NULL AND productid IS NOT NULL AND event_time IS NOT NULL
  AND event_name IN ('product_view', 'add_to_cart', 'purchase')
