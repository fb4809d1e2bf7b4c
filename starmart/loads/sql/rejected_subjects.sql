WITH records AS (
    SELECT subject,
           bool_or(oversize IS NOT NULL) AS has_oversize,
           bool_and(raw_value IS NOT NULL AND numeral IS DISTINCT FROM '') FILTER (is_required)
               AS is_kept
    FROM field_values
    WHERE subject <> 'orders'
    GROUP BY subject, src_pos
)
SELECT subject FROM records WHERE has_oversize AND (is_kept OR subject = 'events')
UNION
SELECT 'orders' FROM order_load_faults
WHERE NOT is_update AND repeated_keys + oversize_orders + oversize_members > 0
