-- uses: landed_files, judged_rows
WITH counted AS (
    SELECT source_type, file_id, count(*) AS n, count(*) FILTER (unreadable) AS bad,
        count(DISTINCT transaction_ref) AS refs, sum(earned_points)::BIGINT AS total
    FROM judged_rows
    GROUP BY ALL
)
SELECT source_type, file_id, file_name, sender, coalesce(strlen(content), 0) AS size_bytes,
    coalesce(n, 0) AS row_count, coalesce(bad, 0) AS unreadable_rows, coalesce(refs, 0) AS distinct_refs,
    coalesce(total, 0) AS points,
    CASE WHEN n IS NULL THEN 'empty' WHEN bad = n THEN 'failed' WHEN bad > 0 THEN 'partial' ELSE 'ok' END AS status
FROM landed_files LEFT JOIN counted USING (source_type, file_id)
