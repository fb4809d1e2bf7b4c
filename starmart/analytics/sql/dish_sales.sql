SELECT restaurant_id, dish, count(DISTINCT src_pos) AS orders, sum(l.quantity)::BIGINT AS quantity,
       row_number() OVER (PARTITION BY restaurant_id ORDER BY sum(l.quantity) DESC, dish)::INTEGER
           AS dish_rank
FROM dish_lines l
GROUP BY restaurant_id, dish
