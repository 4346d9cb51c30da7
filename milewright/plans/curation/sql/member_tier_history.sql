-- uses: stored_transactions AS transactions, typed_bags
WITH days AS (
    SELECT customer_id, transaction_date, first(tier ORDER BY loaded_at DESC, tier DESC) AS tier
    FROM typed_bags
    WHERE customer_id <> '' AND transaction_date IS NOT NULL AND tier IS NOT NULL
    GROUP BY 1, 2
), islands AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY transaction_date)
        - row_number() OVER (PARTITION BY customer_id, tier ORDER BY transaction_date) AS island
    FROM days
)
SELECT customer_id, min(transaction_date) AS valid_from,
    lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to, tier, count(*) AS observed_days
FROM islands
GROUP BY customer_id, tier, island
