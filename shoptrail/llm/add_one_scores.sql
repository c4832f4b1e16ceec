WITH tokens AS MATERIALIZED (
    SELECT doc_id, unnest(list_append(words, 'THE END')) AS token FROM ({{document_words}})
), counts AS (
    SELECT token, count(*) AS seen FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
), totals AS (
    SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS distinct_tokens FROM counts
)
SELECT doc_id, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + distinct_tokens + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, train_tokens
