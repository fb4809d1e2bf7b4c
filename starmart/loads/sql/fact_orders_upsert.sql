SELECT * EXCLUDE (is_update, src_pos), CASE
    WHEN NOT is_update THEN 'kept'
    WHEN bool_and(is_update) OVER (PARTITION BY order_id) THEN 'inserted'
    ELSE 'updated'
END AS merge_action
FROM order_fact_rows
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY is_update DESC, src_pos DESC) = 1
