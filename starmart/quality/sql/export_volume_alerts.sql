WITH arrivals AS (
    SELECT 'raw_orders' AS source_table, export_date FROM raw_orders
    UNION ALL SELECT 'raw_app_events', export_date FROM raw_app_events
    UNION ALL SELECT 'raw_reviews', export_date FROM raw_reviews
    UNION ALL SELECT 'raw_survey', export_date FROM raw_survey
), calendar AS (
    SELECT unnest(generate_series(min(export_date), max(export_date), INTERVAL 1 DAY))::DATE
        AS export_date
    FROM arrivals
), volumes AS (
    SELECT source_table, export_date, count(arrivals.export_date) AS records
    FROM (
        SELECT unnest(['raw_orders', 'raw_app_events', 'raw_reviews', 'raw_survey']) AS source_table, *
        FROM calendar
    ) LEFT JOIN arrivals USING (source_table, export_date)
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT if(count(*) = 4, median(records), NULL) FROM volumes AS earlier
        WHERE earlier.source_table = own.source_table
            AND own.export_date - earlier.export_date IN (7, 14, 21, 28)
    ) AS expected
    FROM volumes AS own
)
SELECT *, CASE
    WHEN records = 0 THEN 'absent'
    WHEN expected IS NULL THEN 'no_baseline'
    WHEN records < 0.5 * expected THEN 'low'
    WHEN records > 1.5 * expected THEN 'high'
    ELSE 'ok'
END AS status
FROM compared
