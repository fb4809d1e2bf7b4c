WITH tokens AS (
    SELECT row_no, doc_id, held_out, unnest(list_append(lower_words, ' ')) AS token
    FROM (
        SELECT *, coalesce(doc_id IN (SELECT doc_id FROM held_out_ids), false) AS held_out
        FROM document_words
    )
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS kinds FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.5) / (train_tokens + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY row_no, doc_id, held_out, train_tokens
