SELECT table_name, subject,
       if(subject IN ('survey', 'orders'), rows_loaded, 0) AS rows_after_stop,
       rows_loaded AS rows_final,
       CASE WHEN status = 'loaded' THEN if(subject IN ('survey', 'orders'), 1, 2) END
           AS loaded_in_run
FROM warehouse_refresh
