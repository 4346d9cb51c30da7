WITH tops AS (
    SELECT source_type, top.key AS attribute, top.value
    FROM processed_txns, json_each(TRY_CAST(additional_data AS JSON)) AS top
    WHERE json_type(TRY_CAST(additional_data AS JSON)) = 'OBJECT'
), entries AS (
    SELECT * FROM tops
    UNION ALL
    SELECT source_type, attribute || '.' || child.key, child.value
    FROM tops, json_each(tops.value) AS child
    WHERE json_type(tops.value) = 'OBJECT'
), counts AS (
    SELECT source_type, attribute, value->>'$' AS text, count(*) AS n
    FROM entries
    WHERE json_type(value) NOT IN ('NULL', 'ARRAY', 'OBJECT')
    GROUP BY ALL
)
SELECT source_type, attribute, sum(n)::BIGINT AS row_count, count(*) AS distinct_values,
    first(text ORDER BY n DESC, text) AS top_value, max(n) AS top_count
FROM counts
GROUP BY ALL
