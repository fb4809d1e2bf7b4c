SELECT occupation, floor(age / 10)::BIGINT * 10 AS age_band, count(*) AS responses,
       avg(order_value) AS avg_order_value, avg(orders_placed) AS avg_orders_placed,
       avg(restaurant_rating) AS avg_restaurant_rating, avg(delivery_rating) AS avg_delivery_rating,
       avg(health_concern) AS avg_health_concern,
       avg(late_delivery::INTEGER) AS late_delivery_share,
       avg(poor_hygiene::INTEGER) AS poor_hygiene_share
FROM dim_customer
GROUP BY ALL
