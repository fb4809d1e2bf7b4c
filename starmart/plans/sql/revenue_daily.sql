SELECT order_date, count(*) AS orders, sum(total)::DECIMAL(20, 2) AS revenue, avg(total) AS aov
FROM complete_orders
GROUP BY ALL
ORDER BY order_date
