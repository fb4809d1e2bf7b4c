SELECT city, subzone, count(*) AS orders, sum(total)::DECIMAL(20, 2) AS revenue
FROM located_orders
GROUP BY ALL
ORDER BY revenue DESC NULLS FIRST, city, subzone
