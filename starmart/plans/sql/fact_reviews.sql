SELECT reviewer_id, score, "time", summary, sentiment_score FROM scored_reviews
