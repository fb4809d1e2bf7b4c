SELECT 'CLK_U' || row_number() OVER (ORDER BY min(src_pos)) AS user_sk, user_id
FROM typed_events
GROUP BY user_id
