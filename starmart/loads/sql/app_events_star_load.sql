SELECT * FROM fact_app_events WHERE 'events' NOT IN (SELECT subject FROM rejected_subjects)
