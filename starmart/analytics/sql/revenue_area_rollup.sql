SELECT order_month,
       CASE grouping(city, subzone) WHEN 0 THEN 'subzone' WHEN 1 THEN 'city' ELSE 'all' END
           AS area_level,
       city, subzone, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       sum(total)::DECIMAL(20, 2) AS revenue
FROM located_orders
GROUP BY order_month, ROLLUP (city, subzone)
