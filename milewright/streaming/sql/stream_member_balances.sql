WITH versions AS (
    SELECT * FROM nested_records
    WHERE transaction_info.transaction_ref IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY transaction_info.transaction_ref ORDER BY received_at DESC, record_id DESC
    )
)
SELECT customer_id, count(*) AS transactions, coalesce(sum(transaction_info.earned_points), 0)::BIGINT AS balance,
    max(received_at) AS last_received
FROM versions
WHERE customer_id <> ''
GROUP BY customer_id
