SELECT source_table, src_pos, field_name,
       if(raw_value IS NULL, 'missing', 'unreadable') AS problem, raw_value
FROM field_values
WHERE source_table <> 'raw_order_updates' AND is_required AND (raw_value IS NULL OR NOT is_readable)
