SELECT order_id, restaurant_id, order_date, total,
       (bill_subtotal + coalesce(packaging_charges, 0) - coalesce(restaurant_discount_promo, 0)
        - coalesce(restaurant_discount_flat, 0) - coalesce(gold_discount, 0)
        - coalesce(brand_pack_discount, 0))::DECIMAL(20, 2) AS expected_total,
       (total - expected_total)::DECIMAL(20, 2) AS difference
FROM complete_orders
WHERE abs(difference) > 0.01
