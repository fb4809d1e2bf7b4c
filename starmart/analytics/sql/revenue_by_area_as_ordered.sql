SELECT v.city, v.subzone, count(*) AS orders, sum(total)::DECIMAL(20, 2) AS revenue
FROM complete_orders o ASOF LEFT JOIN dim_restaurant_history v
    ON o.restaurant_id = v.restaurant_id AND order_date >= valid_from
GROUP BY ALL
