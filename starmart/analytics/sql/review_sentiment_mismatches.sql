SELECT *, if(score >= 4, 'negative_text', 'positive_text') AS mismatch
FROM fact_reviews
WHERE score >= 4 AND sentiment_score <= -0.25 OR score <= 2 AND sentiment_score >= 0.25
