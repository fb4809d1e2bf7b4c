WITH dated(source_table, export_date, own_time) AS (
    SELECT 'raw_orders', export_date, order_placed_at FROM typed_orders WHERE NOT is_update
    UNION ALL
    SELECT 'raw_app_events', export_date, event_time FROM typed_events
    UNION ALL
    SELECT 'raw_reviews', export_date, make_timestamp(1000000 * try_cast(
        regexp_extract(regexp_replace(review_time, $padding, '', 'g'), '^\d{1,10}$') AS BIGINT))
    FROM review_texts
), delays AS (
    SELECT source_table, (export_date - own_time::DATE)::INTEGER AS days_late, count(*) AS records
    FROM dated
    WHERE own_time IS NOT NULL
    GROUP BY ALL
)
SELECT *, sum(records) OVER (PARTITION BY source_table ORDER BY days_late)
          / sum(records) OVER (PARTITION BY source_table) AS share_arrived
FROM delays
