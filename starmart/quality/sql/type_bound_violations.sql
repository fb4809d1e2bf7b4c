SELECT DISTINCT source_table, src_pos AS record_pos, field_name, oversize AS problem, raw_value
FROM field_values
WHERE oversize IS NOT NULL
