WITH stripped AS (
    SELECT *, regexp_replace(event_ts, $padding, '', 'g') AS time_text FROM event_texts
)
SELECT src_pos, export_date, user_id,
       try_cast(try_cast(regexp_extract(session_id, $numeral, 1) AS DECIMAL(18, 0)) AS INTEGER)
           AS sessionid,
       event_ts AS "timestamp",
       nullif(regexp_replace(event_type, $padding, '', 'g'), 'nan') AS event_name,
       nullif(regexp_replace(product_id, $padding, '', 'g'), 'nan') AS productid,
       try_cast(regexp_extract(amount, $numeral, 1) AS DECIMAL(10, 2)) AS amount,
       nullif(regexp_replace(outcome, $padding, '', 'g'), 'nan') AS outcome,
       CASE WHEN NOT starts_with(time_text, '0000') AND regexp_full_match(
                time_text,
                '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?'
                || '(Z|[+-]\d\d:\d\d)?)?'
            )
            THEN try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
       END AS event_time
FROM stripped
