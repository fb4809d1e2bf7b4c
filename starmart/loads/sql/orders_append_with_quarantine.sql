WITH judged AS (
    SELECT DISTINCT src_pos AS update_seq, order_id, CASE
        WHEN NOT is_complete THEN 'incomplete'
        WHEN src_pos IN (
            SELECT record_pos FROM type_bound_violations WHERE source_table = 'raw_order_updates'
        ) THEN 'oversize'
        WHEN order_id IN (SELECT order_id FROM complete_orders) THEN 'existing_key'
    END AS fault
    FROM typed_orders
    WHERE is_update
)
SELECT update_seq, order_id, coalesce(fault, if(
    row_number() OVER (PARTITION BY order_id, fault ORDER BY update_seq) = 1,
    'appended', 'repeated_key'
)) AS disposition
FROM judged
