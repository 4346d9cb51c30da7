-- uses: dedup_transactions, unified_backfill
WITH candidates AS (
    SELECT *, loaded_at AS updated_at, false AS landed FROM dedup_transactions
    UNION ALL BY NAME
    SELECT *, arrived_at AS updated_at, true AS landed FROM unified_backfill
)
SELECT customer_id, flight_no, departure, arrival, transaction_date, earned_points, transaction_ref, channel,
    additional_data, source_type, updated_at,
    CASE WHEN NOT landed THEN 'kept' WHEN bool_and(landed) OVER (PARTITION BY transaction_ref) THEN 'inserted'
        ELSE 'replaced' END AS action
FROM candidates
WHERE transaction_ref IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY transaction_ref ORDER BY updated_at DESC, landed DESC, source_type DESC, file_id DESC, record_no DESC
)
