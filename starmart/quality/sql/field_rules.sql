-- Each source field's kind, its stored width less any prefix, and whether it is required.
SELECT subject, unnest(names) AS field_name, kind, width, is_required
FROM (VALUES
    ('orders', ['order_id', 'restaurant_id'], 'text', 100, true),
    ('orders', ['customer_id'], 'text', 96, true),
    ('orders', ['restaurant_name'], 'stripped', 200, false),
    ('orders', ['subzone', 'city'], 'stripped', 100, false),
    ('orders', ['order_placed_at'], 'time', NULL, true),
    ('orders', ['order_status', 'delivery_type', 'order_ready_marked'], 'text', 50, false),
    ('orders', ['distance_text', 'items_in_order', 'instructions', 'discount_construct',
                'cancellation_reason'], 'text', NULL, false),
    ('orders', ['bill_subtotal', 'packaging_charges', 'restaurant_discount_promo',
                'restaurant_discount_flat', 'gold_discount', 'brand_pack_discount', 'total',
                'restaurant_compensation', 'restaurant_penalty', 'kpt_duration',
                'rider_wait_time'], 'decimal', NULL, false),
    ('events', ['user_id'], 'text', 50, true),
    ('events', ['session_id'], 'rounded', NULL, false),
    ('events', ['event_ts'], 'time', 50, false),
    ('events', ['event_type', 'product_id', 'outcome'], 'stripped', 100, false),
    ('events', ['amount'], 'decimal', NULL, false),
    ('reviews', ['user_id'], 'text', 46, true),
    ('reviews', ['score'], 'rounded', NULL, true),
    ('reviews', ['review_time'], 'time', 50, false),
    ('reviews', ['summary'], 'text', NULL, true),
    ('reviews', ['product_id', 'review_text'], 'text', NULL, false),
    ('survey', ['age', 'family_size', 'restaurant_rating', 'delivery_rating', 'orders_placed',
                'order_value'], 'truncated', NULL, true),
    ('survey', ['delivery_time'], 'rounded', NULL, false),
    ('survey', ['gender'], 'text', 10, false),
    ('survey', ['marital_status'], 'text', 20, false),
    ('survey', ['occupation', 'education', 'medium_used', 'meal_category', 'preference',
                'max_wait_time', 'influence_of_rating'], 'text', 50, false),
    ('survey', ['ease_convenience', 'health_concern', 'bad_experience', 'more_offers_discount',
                'self_cooking', 'late_delivery', 'poor_hygiene'], 'text', NULL, false)
) AS rules(subject, names, kind, width, is_required)
