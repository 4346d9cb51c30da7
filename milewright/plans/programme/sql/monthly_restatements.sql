-- uses: dedup_transactions
-- Deduplicates the table afresh for every month, as it stood when that month was closed.
WITH months AS (
    SELECT DISTINCT date_trunc('month', transaction_date)::DATE AS txn_month FROM processed_txns
), at_close AS (
    SELECT * FROM months JOIN processed_txns ON loaded_at < txn_month + INTERVAL 1 MONTH + INTERVAL 7 DAYS
    QUALIFY transaction_ref IS NULL OR 1 = row_number() OVER (
        PARTITION BY txn_month, transaction_ref
        ORDER BY loaded_at DESC, customer_id DESC NULLS LAST, flight_no DESC NULLS LAST, departure DESC NULLS LAST,
            arrival DESC NULLS LAST, transaction_date DESC NULLS LAST, earned_points DESC NULLS LAST
    )
), counted AS (
    SELECT txn_month, earned_points, true AS closing
    FROM at_close
    WHERE date_trunc('month', transaction_date) = txn_month
    UNION ALL
    SELECT date_trunc('month', transaction_date)::DATE, earned_points, false FROM dedup_transactions
)
SELECT txn_month,
    count(*) FILTER (closing) AS closing_transactions,
    coalesce(sum(earned_points) FILTER (closing), 0)::BIGINT AS closing_points,
    count(*) FILTER (NOT closing) AS current_transactions,
    coalesce(sum(earned_points) FILTER (NOT closing), 0)::BIGINT AS current_points,
    current_points - closing_points AS restated_points
FROM counted
WHERE txn_month IS NOT NULL
GROUP BY txn_month
