SELECT * EXCLUDE (is_update, src_pos) FROM order_fact_rows WHERE NOT is_update
