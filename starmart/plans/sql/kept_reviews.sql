WITH reviews AS (
    SELECT min(src_pos) AS src_pos, min(export_date) AS export_date, user_id, summary,
           review_time AS "time",
           try_cast(try_cast(regexp_extract(r.score, $numeral, 1) AS DECIMAL(18, 0)) AS INTEGER)
               AS score
    FROM review_texts r
    GROUP BY user_id, r.score, review_time, summary
)
SELECT *,
       'REV_' || user_id AS reviewer_id,
       try_cast(regexp_extract(regexp_replace("time", $padding, '', 'g'), '^\d{1,10}$') AS BIGINT)
           AS seconds
FROM reviews
WHERE user_id IS NOT NULL AND summary IS NOT NULL AND score IS NOT NULL
