SELECT row_number() OVER (ORDER BY src_pos) AS review_id,
       user_id, score, seconds AS "time", summary, sentiment_score
FROM scored_reviews
