SELECT * FROM top_restaurants ORDER BY revenue DESC NULLS FIRST, restaurant_id LIMIT 20
