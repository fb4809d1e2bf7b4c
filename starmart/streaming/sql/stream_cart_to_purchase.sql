SELECT p.src_pos, p.user_id, p.productid, p.event_time AS purchased_at, p.amount,
       max(c.event_time) AS carted_at
FROM product_events p LEFT JOIN product_events c
    ON c.event_name = 'add_to_cart' AND c.user_id = p.user_id AND c.productid = p.productid
   AND c.event_time BETWEEN p.event_time - INTERVAL 60 MINUTE AND p.event_time
WHERE p.event_name = 'purchase'
GROUP BY ALL
