-- uses: dedup_transactions
WITH cleaned AS (
    SELECT * REPLACE (lower(trim(channel, ' ')) AS channel), date_trunc('month', transaction_date)::DATE AS txn_month
    FROM dedup_transactions
)
SELECT (3 - grouping(txn_month) - grouping(channel) - grouping(source_type))::INT AS depth,
    txn_month, channel, source_type, count(*) AS transactions, count(DISTINCT nullif(customer_id, '')) AS members,
    coalesce(sum(earned_points), 0)::BIGINT AS points
FROM cleaned
GROUP BY ROLLUP (txn_month, channel, source_type)
HAVING transactions > 0
