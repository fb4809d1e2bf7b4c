-- The records of both order sources, with missing values as null.
WITH records AS (
    SELECT false AS is_update, * FROM raw_orders
    UNION ALL
    SELECT true, * FROM raw_order_updates
)
SELECT is_update, src_pos, export_date,
       CASE WHEN COLUMNS(* EXCLUDE (is_update, src_pos, export_date)) NOT IN $missing
            THEN COLUMNS(* EXCLUDE (is_update, src_pos, export_date)) END
FROM records
