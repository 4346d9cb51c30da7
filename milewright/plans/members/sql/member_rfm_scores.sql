-- uses: dedup_transactions
WITH members AS (
    SELECT customer_id, (DATE '2025-01-01' - max(transaction_date))::INT AS recency_days, count(*) AS transactions,
        coalesce(sum(earned_points), 0)::BIGINT AS points
    FROM dedup_transactions
    WHERE customer_id <> '' AND transaction_date < DATE '2025-01-01'
    GROUP BY customer_id
)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY transactions) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY points) - 1) // count(*) OVER ())::INT AS points_score
FROM members
