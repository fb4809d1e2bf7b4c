WITH present AS (
    SELECT * FROM field_values WHERE source_table <> 'raw_order_updates'
)
SELECT 'raw_' || replace(subject, 'events', 'app_events') AS source_table, field_name,
       count(src_pos) AS records,
       count(src_pos) - count(raw_value) AS missing,
       count(*) FILTER (stripped <> raw_value) AS padded,
       count(DISTINCT raw_value) AS distinct_values,
       max(length(raw_value))::INTEGER AS max_length,
       CASE WHEN rules.kind NOT IN ('text', 'stripped')
            THEN count(raw_value) FILTER (NOT is_readable) END AS unreadable
FROM field_rules rules LEFT JOIN present USING (subject, field_name)
GROUP BY subject, field_name, rules.kind
