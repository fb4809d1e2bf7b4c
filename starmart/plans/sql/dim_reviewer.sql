SELECT DISTINCT reviewer_id FROM kept_reviews
