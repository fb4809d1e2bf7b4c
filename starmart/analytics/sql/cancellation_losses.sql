WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id) AS everything FROM complete_orders
)
SELECT restaurant_id, cancellation_reason, count(*) AS failed_orders,
       sum(total)::DECIMAL(20, 2) AS lost_total,
       sum(restaurant_compensation)::DECIMAL(20, 2) AS compensation,
       sum(restaurant_penalty)::DECIMAL(20, 2) AS penalty,
       ((20000 * count(*) + everything) // (2 * everything) * 0.01)::DECIMAL(5, 2) AS pct_of_orders
FROM counted
WHERE lower(regexp_replace(order_status, $padding, '', 'g'))
    IN ('rejected', 'cancelled', 'returned', 'timed out')
GROUP BY restaurant_id, cancellation_reason, everything
