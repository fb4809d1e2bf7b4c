-- The records of both order sources in stored form.
WITH tidied AS (
    SELECT *, trim(regexp_replace(order_placed_at, $spaces, ' ', 'g')) AS time_text
    FROM order_texts
), typed AS (
    SELECT is_update, src_pos, export_date, order_id, restaurant_id,
           regexp_replace(COLUMNS(['restaurant_name', 'subzone', 'city']), $padding, '', 'g'),
           'ORD_' || customer_id AS customer_id,
           CASE WHEN regexp_full_match(time_text, '(0?[1-9]|1[012]):\d\d? \w\w, \w+ \d\d? \d{4}')
                 AND NOT ends_with(time_text, '0000')
                THEN try_strptime(time_text, '%I:%M %p, %B %d %Y') END AS order_placed_at,
           order_status, delivery_type, distance_text AS distance, items_in_order, instructions,
           discount_construct, cancellation_reason, order_ready_marked,
           try_cast(regexp_extract(
               COLUMNS('total|charges|_discount|compensation|penalty|duration|wait'), $numeral, 1
           ) AS DECIMAL(10, 2))
    FROM tidied
)
SELECT *,
       order_placed_at::DATE AS order_date,
       date_trunc('month', order_placed_at)::DATE AS order_month,
       order_id || restaurant_id || customer_id || order_placed_at IS NOT NULL AS is_complete
FROM typed
