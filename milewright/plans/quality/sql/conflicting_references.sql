-- uses: dedup_transactions
SELECT transaction_ref, count(*) AS row_count, count(DISTINCT p.customer_id) AS customer_count,
    count(DISTINCT p.earned_points) AS points_count, min(p.loaded_at) AS first_loaded, max(p.loaded_at) AS last_loaded,
    CASE WHEN customer_count > 1 THEN 'customer_conflict' WHEN points_count > 1 THEN 'points_conflict' ELSE 'replay' END
        AS kind,
    (coalesce(sum(p.earned_points), 0) - coalesce(max(kept.earned_points), 0))::BIGINT AS excess_points
FROM processed_txns AS p JOIN dedup_transactions AS kept USING (transaction_ref)
GROUP BY transaction_ref
HAVING row_count > 1
