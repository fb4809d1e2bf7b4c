SELECT city, dayname(order_placed_at) AS weekday, hour(order_placed_at)::INTEGER AS order_hour,
       count(*) AS orders, sum(total)::DECIMAL(20, 2) AS revenue,
       avg(kpt_duration) AS avg_kitchen_minutes,
       count(*) / sum(count(*)) OVER (PARTITION BY city) AS "share"
FROM located_orders
GROUP BY 1, 2, 3
