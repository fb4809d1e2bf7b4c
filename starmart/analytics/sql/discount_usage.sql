WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_placed_at, src_pos) AS nth
    FROM complete_orders
)
SELECT order_month, discount_construct, count(*) AS orders,
       count(DISTINCT customer_id) AS customers, count(*) FILTER (nth = 1) AS first_orders,
       sum(bill_subtotal)::DECIMAL(20, 2) AS subtotal,
       sum(coalesce(restaurant_discount_promo, 0) + coalesce(restaurant_discount_flat, 0)
           + coalesce(gold_discount, 0) + coalesce(brand_pack_discount, 0))::DECIMAL(20, 2)
           AS discount,
       sum(total)::DECIMAL(20, 2) AS revenue,
       discount::DOUBLE / nullif(subtotal, 0) AS discount_rate
FROM numbered
GROUP BY order_month, discount_construct
