SELECT score, count(*) AS reviews, avg(sentiment_score) AS avg_sentiment
FROM scored_reviews
GROUP BY ALL
ORDER BY score
