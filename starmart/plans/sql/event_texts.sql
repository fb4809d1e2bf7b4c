-- The event records, with missing values as null.
SELECT src_pos, export_date,
       CASE WHEN COLUMNS(* EXCLUDE (src_pos, export_date)) NOT IN $missing
            THEN COLUMNS(* EXCLUDE (src_pos, export_date)) END
FROM raw_app_events
