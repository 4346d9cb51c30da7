-- The baseline columns of language_model_scores. `folds` has each doc_id with `held_out`; a space stands for the end.
WITH tokens AS (
    SELECT doc_id, held_out, unnest(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) || [' ']) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, train_tokens,
    sum(log10((coalesce(seen, 0) + 0.1) / (train_tokens + 0.1 * (size + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), (SELECT sum(seen)::BIGINT AS train_tokens, count(*) AS size FROM counts)
GROUP BY ALL
