SELECT * FROM fact_orders WHERE 'orders' NOT IN (SELECT subject FROM rejected_subjects)
