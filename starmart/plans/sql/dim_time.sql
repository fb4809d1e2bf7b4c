SELECT row_number() OVER (ORDER BY min(src_pos)) AS time_key,
       order_placed_at,
       order_placed_at::DATE AS "date",
       strftime(order_placed_at, '%H:%M:%S') AS "time",
       day(order_placed_at)::INTEGER AS "day",
       month(order_placed_at)::INTEGER AS "month",
       year(order_placed_at)::INTEGER AS "year",
       dayname(order_placed_at) AS weekday
FROM typed_orders
WHERE NOT is_update
GROUP BY order_placed_at
