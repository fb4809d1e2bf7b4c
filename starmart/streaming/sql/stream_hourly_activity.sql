WITH records AS (
    SELECT e.event_time, e.event_name, e.amount, e.export_date - e.event_time::DATE > 2 AS is_late,
           1 = row_number() OVER (
               PARTITION BY is_late, t.user_id, t.session_id, t.event_ts, t.event_type,
                            t.product_id, t.amount, t.outcome
           ) AS is_first
    FROM typed_events e JOIN event_texts t USING (src_pos)
    WHERE e.event_time IS NOT NULL
)
SELECT date_trunc('hour', event_time) AS hour_start, event_name,
       count(*) FILTER (is_first AND NOT is_late) AS events,
       sum(amount) FILTER (is_first AND NOT is_late)::DECIMAL(20, 2) AS amount,
       count(*) FILTER (is_late) AS late_records
FROM records
GROUP BY ALL
