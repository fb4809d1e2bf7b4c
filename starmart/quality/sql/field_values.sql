-- One row per record and field of every source, judged by its field's rules.
WITH cells AS (
    SELECT 'orders' AS subject, if(is_update, 'raw_order_updates', 'raw_orders') AS source_table,
           src_pos, field_name, raw_value
    FROM order_texts UNPIVOT INCLUDE NULLS (
        raw_value FOR field_name IN (COLUMNS(* EXCLUDE (is_update, src_pos, export_date))))
    UNION ALL
    SELECT 'events', 'raw_app_events', src_pos, field_name, raw_value
    FROM event_texts UNPIVOT INCLUDE NULLS (
        raw_value FOR field_name IN (COLUMNS(* EXCLUDE (src_pos, export_date))))
    UNION ALL
    SELECT 'reviews', 'raw_reviews', src_pos, field_name, raw_value
    FROM review_texts UNPIVOT INCLUDE NULLS (
        raw_value FOR field_name IN (COLUMNS(* EXCLUDE (src_pos, export_date))))
    UNION ALL
    SELECT 'survey', 'raw_survey', src_pos, field_name, raw_value
    FROM response_texts UNPIVOT INCLUDE NULLS (
        raw_value FOR field_name IN (COLUMNS(* EXCLUDE (src_pos, export_date))))
), timed AS (
    SELECT if(is_update, 'raw_order_updates', 'raw_orders') AS source_table,
           src_pos, true AS has_time
    FROM typed_orders WHERE order_placed_at IS NOT NULL
    UNION
    SELECT 'raw_app_events', src_pos, true FROM typed_events WHERE event_time IS NOT NULL
    UNION
    SELECT 'raw_reviews', src_pos, true FROM review_texts
    WHERE regexp_full_match(regexp_replace(review_time, $padding, '', 'g'), '\d{1,10}')
), numerals AS (
    SELECT *,
           regexp_replace(raw_value, $padding, '', 'g') AS stripped,
           CASE WHEN kind IN ('decimal', 'rounded', 'truncated')
                THEN regexp_extract(raw_value, $numeral, 1) END AS numeral
    FROM cells JOIN field_rules USING (subject, field_name)
    LEFT JOIN timed USING (source_table, src_pos)
), judged AS (
    SELECT *, CASE kind
        WHEN 'time' THEN has_time IS NOT NULL
        WHEN 'decimal' THEN try_cast(numeral AS DECIMAL(10, 2)) IS NOT NULL
        WHEN 'rounded' THEN try_cast(try_cast(numeral AS DECIMAL(18, 0)) AS INTEGER) IS NOT NULL
        WHEN 'truncated'
            THEN try_cast(trunc(try_cast(numeral AS DECIMAL(38, 24))) AS INTEGER) IS NOT NULL
    END AS is_readable
    FROM numerals
)
SELECT *, CASE
    WHEN numeral <> '' AND NOT is_readable THEN 'out_of_range'
    WHEN length(rtrim(if(kind = 'stripped', stripped, raw_value), ' ')) > width THEN 'too_long'
END AS oversize
FROM judged
