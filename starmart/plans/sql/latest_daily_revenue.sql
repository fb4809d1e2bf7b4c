SELECT * FROM revenue_daily ORDER BY order_date DESC LIMIT 20
