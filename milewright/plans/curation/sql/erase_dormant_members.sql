-- uses: unified_backfill
WITH dormant AS (
    SELECT customer_id AS member
    FROM (
        SELECT customer_id, loaded_at AS active_at FROM processed_txns
        UNION ALL SELECT customer_id, redeemed_at FROM redemptions
        UNION ALL SELECT customer_id, arrived_at FROM unified_backfill
    )
    WHERE customer_id <> ''
    GROUP BY customer_id HAVING max(active_at) < TIMESTAMP '2024-01-01'
)
SELECT stored.* REPLACE (
        if(member IS NULL, customer_id, NULL) AS customer_id,
        if(member IS NULL, additional_data, '{}') AS additional_data
    ),
    member IS NOT NULL AS erased
FROM processed_txns AS stored LEFT JOIN dormant ON customer_id = member
