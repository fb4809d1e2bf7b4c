SELECT * FROM revenue_by_area ORDER BY revenue DESC NULLS FIRST, city, subzone LIMIT 20
