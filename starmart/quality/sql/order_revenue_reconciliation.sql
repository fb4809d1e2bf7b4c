SELECT export_date, CASE
    WHEN order_id IS NULL THEN 'no_order_id'
    WHEN restaurant_id IS NULL THEN 'no_restaurant_id'
    WHEN customer_id IS NULL THEN 'no_customer_id'
    WHEN order_placed_at IS NULL THEN 'no_order_placed_at'
    WHEN total IS NULL THEN 'unpriced'
    ELSE 'counted'
END AS outcome, count(*) AS records, sum(total)::DECIMAL(20, 2) AS amount
FROM typed_orders
WHERE NOT is_update
GROUP BY ALL
