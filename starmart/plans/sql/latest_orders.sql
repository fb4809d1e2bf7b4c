SELECT order_id, order_placed_at, order_date, order_status, delivery_type, distance_km, items_count,
       bill_subtotal, packaging_charges, restaurant_discount_promo, restaurant_discount_flat,
       gold_discount, brand_pack_discount, total, restaurant_id, restaurant_name, subzone, city
FROM located_orders
ORDER BY order_placed_at DESC, order_id, src_pos
LIMIT 20
