WITH daily AS (
    SELECT restaurant_id, order_date, count(*) AS orders, sum(total) AS total
    FROM complete_orders
    GROUP BY ALL
), spans AS (
    SELECT d.restaurant_id, d.order_date, d.orders, e.total, d.order_date - e.order_date AS age
    FROM daily d JOIN daily e ON d.restaurant_id = e.restaurant_id AND e.order_date <= d.order_date
)
SELECT restaurant_id, order_date, orders,
       sum(total) FILTER (age = 0)::DECIMAL(20, 2) AS revenue,
       sum(total) FILTER (age < 7)::DECIMAL(20, 2) AS revenue_7d,
       sum(total) FILTER (age BETWEEN 7 AND 13)::DECIMAL(20, 2) AS revenue_prior_7d,
       sum(total)::DECIMAL(20, 2) AS revenue_to_date
FROM spans
GROUP BY ALL
