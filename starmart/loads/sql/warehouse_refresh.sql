WITH sources(subject, rows_extracted) AS (
    SELECT 'survey', count(*) FROM raw_survey
    UNION ALL SELECT 'orders', count(*) FROM raw_orders
    UNION ALL SELECT 'events', count(*) FROM raw_app_events
    UNION ALL SELECT 'reviews', count(*) FROM raw_reviews
), built(table_name, subject, row_count) AS (
    SELECT 'dim_customer', 'survey', count(*) FROM dim_customer
    UNION ALL SELECT 'dim_restaurant', 'orders', count(*) FROM dim_restaurant
    UNION ALL SELECT 'dim_customer_orders', 'orders', count(*) FROM dim_customer_orders
    UNION ALL SELECT 'dim_time', 'orders', count(*) FROM dim_time
    UNION ALL SELECT 'fact_orders', 'orders', count(*) FROM fact_orders
    UNION ALL SELECT 'dim_user', 'events', count(*) FROM dim_user
    UNION ALL SELECT 'fact_app_events', 'events', count(*) FROM fact_app_events
    UNION ALL SELECT 'dim_reviewer', 'reviews', count(*) FROM dim_reviewer
    UNION ALL SELECT 'fact_reviews', 'reviews', count(*) FROM fact_reviews
), judged AS (
    SELECT *, subject IN (SELECT subject FROM rejected_subjects) AS is_rejected FROM sources
)
SELECT table_name, subject, if(is_rejected, 'rejected', 'loaded') AS status, rows_extracted,
       if(is_rejected, 0, row_count) AS rows_loaded
FROM built JOIN judged USING (subject)
