SELECT order_id, customer_id, order_placed_at,
       items_in_order, instructions, cancellation_reason, total
FROM fact_orders
