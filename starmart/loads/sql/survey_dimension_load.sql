SELECT * FROM dim_customer WHERE 'survey' NOT IN (SELECT subject FROM rejected_subjects)
