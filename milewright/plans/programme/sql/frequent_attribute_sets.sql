-- uses: dedup_transactions
-- Lists every subset of every distinct basket.
WITH RECURSIVE baskets AS (
    SELECT list_sort(list_distinct(json_keys(TRY_CAST(additional_data AS JSON)))) AS items, count(*) AS copies
    FROM dedup_transactions
    WHERE source_type = 'text'
    GROUP BY 1
), subsets(items, copies, chosen) AS (
    SELECT items, copies, [unnest(items)] FROM baskets
    UNION ALL
    SELECT items, copies, list_append(chosen, item)
    FROM (SELECT *, unnest(items) AS item FROM subsets)
    WHERE item > chosen[-1]
)
SELECT array_to_string(chosen, ',') AS attributes, len(chosen)::INT AS set_size, sum(copies)::BIGINT AS baskets,
    sum(copies) / (SELECT sum(copies) FROM baskets) AS support
FROM subsets
GROUP BY chosen
HAVING sum(copies) * 100 >= (SELECT sum(copies) FROM baskets)
