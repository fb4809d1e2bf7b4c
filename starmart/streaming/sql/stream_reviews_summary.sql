SELECT * FROM reviews_summary
