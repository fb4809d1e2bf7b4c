WITH summaries AS (
    SELECT src_pos, regexp_extract_all(lower(summary), '[a-z]+') AS words FROM kept_reviews
), tokens AS (
    SELECT src_pos, unnest(words) AS word, unnest(list_prepend('', words)) AS word_before
    FROM summaries
), means AS (
    SELECT src_pos, avg(polarity * if(word_before IN ('not', 'no', 'never'), -0.5, 1)) AS mean
    FROM tokens JOIN sentiment_lexicon USING (word)
    GROUP BY src_pos
)
SELECT *, coalesce(mean, 0) AS sentiment_score FROM kept_reviews LEFT JOIN means USING (src_pos)
