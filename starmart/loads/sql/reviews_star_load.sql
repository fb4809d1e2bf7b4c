SELECT * FROM fact_reviews WHERE 'reviews' NOT IN (SELECT subject FROM rejected_subjects)
