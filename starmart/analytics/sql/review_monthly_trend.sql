WITH dated AS (
    SELECT *, date_trunc('month', make_timestamp(seconds * 1000000))::DATE AS review_month,
           seconds = min(seconds) OVER (PARTITION BY user_id) AS is_first
    FROM scored_reviews
)
SELECT review_month, count(*) AS reviews, count(DISTINCT user_id) AS reviewers,
       count(DISTINCT user_id) FILTER (is_first) AS new_reviewers,
       avg(score) AS avg_score, avg(sentiment_score) AS avg_sentiment
FROM dated
GROUP BY ALL
