WITH versions AS (
    SELECT DISTINCT is_update, src_pos, order_id,
                    order_placed_at, order_status, restaurant_id, total
    FROM order_fact_rows
), compared AS (
    SELECT is_update, src_pos, order_id,
           row_number() OVER history = 1 AS is_new,
           concat_ws(',',
               if(order_placed_at <> lag(order_placed_at) OVER history, 'order_placed_at', NULL),
               if(order_status IS DISTINCT FROM lag(order_status) OVER history,
                  'order_status', NULL),
               if(restaurant_id <> lag(restaurant_id) OVER history, 'restaurant_id', NULL),
               if(total IS DISTINCT FROM lag(total) OVER history, 'total', NULL)
           ) AS differing,
           coalesce(total, 0) - coalesce(lag(total) OVER history, 0) AS delta
    FROM versions
    WINDOW history AS (PARTITION BY order_id ORDER BY is_update, src_pos)
)
SELECT src_pos AS update_seq, order_id,
       CASE WHEN is_new THEN 'new' WHEN differing = '' THEN 'same' ELSE 'changed' END
           AS change_type,
       if(change_type = 'changed', differing, NULL) AS changed_fields,
       delta::DECIMAL(20, 2) AS total_delta
FROM compared
WHERE is_update
