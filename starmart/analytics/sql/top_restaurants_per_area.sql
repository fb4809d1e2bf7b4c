SELECT city, subzone,
       row_number() OVER (PARTITION BY city, subzone ORDER BY revenue DESC, restaurant_id)::INTEGER
           AS area_rank,
       restaurant_id, restaurant_name, orders, revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY city, subzone), 0) AS area_share
FROM top_restaurants
WHERE revenue IS NOT NULL
QUALIFY area_rank <= 3
