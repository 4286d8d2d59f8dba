-- uses: document_words, id_checksums
WITH tokens AS (
    SELECT doc_id, checksum % 7 = 2 AS held_out, unnest(lower_words || ['']) AS token
    FROM document_words JOIN id_checksums USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
), overall AS (
    SELECT coalesce(sum(seen), 0)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
       sum(log10((coalesce(seen, 0) + 1) / (train_tokens + vocabulary + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), overall
GROUP BY doc_id, held_out, train_tokens
