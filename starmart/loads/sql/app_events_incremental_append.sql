WITH batched AS (
    SELECT user_id, src_pos, if(export_date < DATE '2024-03-01', 1, 2) AS batch FROM typed_events
)
SELECT 'CLK_U' || row_number() OVER (ORDER BY min([batch, src_pos])) AS user_sk,
       user_id, min(batch) AS first_batch, count(*) AS events
FROM batched
GROUP BY user_id
