-- The fact's columns for the complete records of both order sources.
SELECT is_update, src_pos, order_id, restaurant_id, customer_id, order_placed_at, order_status,
       delivery_type, distance, items_in_order, instructions, discount_construct, bill_subtotal,
       packaging_charges, restaurant_discount_promo, restaurant_discount_flat, gold_discount,
       brand_pack_discount, total, cancellation_reason, restaurant_compensation,
       restaurant_penalty, kpt_duration, rider_wait_time, order_ready_marked
FROM typed_orders
WHERE is_complete
