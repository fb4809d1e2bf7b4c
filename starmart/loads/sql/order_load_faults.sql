-- What would reject each order source as a full export.
WITH oversize AS (
    SELECT source_table = 'raw_order_updates' AS is_update, src_pos,
           bool_or(field_name NOT IN ('restaurant_name', 'subzone', 'city')) AS in_fact,
           bool_or(field_name IN ('restaurant_id', 'restaurant_name', 'subzone', 'city'))
               AS in_restaurant,
           bool_or(field_name = 'customer_id') AS in_customer
    FROM field_values
    WHERE subject = 'orders' AND oversize IS NOT NULL
    GROUP BY ALL
), records AS (
    SELECT *,
           count(*) FILTER (is_complete) OVER (PARTITION BY is_update, order_id) > 1 AS is_repeated,
           restaurant_id IS NOT NULL AND 1 = row_number() OVER (
               PARTITION BY is_update, restaurant_id ORDER BY restaurant_name, src_pos
           ) AS is_member
    FROM typed_orders LEFT JOIN oversize USING (is_update, src_pos)
)
SELECT is_update,
       count(DISTINCT order_id) FILTER (is_repeated) AS repeated_keys,
       count(*) FILTER (is_complete AND in_fact) AS oversize_orders,
       count(*) FILTER (is_member AND in_restaurant)
           + count(DISTINCT customer_id) FILTER (in_customer) AS oversize_members
FROM (VALUES (false), (true)) AS sources(is_update) LEFT JOIN records USING (is_update)
GROUP BY is_update
