-- uses: dedup_transactions
WITH flown AS (
    SELECT customer_id, transaction_date, (transaction_date + INTERVAL 12 MONTHS)::DATE AS good_until,
        earned_points AS credited, nullif(earned_points, 2147483647) AS earned_points
    FROM dedup_transactions
    WHERE customer_id <> '' AND transaction_date < DATE '2025-01-01'
), lapses AS (
    SELECT customer_id, max(transaction_date) AS lapsed_after
    FROM flown AS f
    WHERE good_until <= DATE '2025-01-01' AND NOT EXISTS (
        FROM flown AS later
        WHERE later.customer_id = f.customer_id
            AND later.transaction_date > f.transaction_date AND later.transaction_date < f.good_until
    )
    GROUP BY customer_id
)
SELECT customer_id, max(transaction_date) AS last_flight, max(good_until) AS expires_on,
    coalesce(sum(earned_points) FILTER (lapsed_after IS NULL OR transaction_date > lapsed_after), 0)::BIGINT
        AS live_points,
    coalesce(sum(earned_points) FILTER (transaction_date <= lapsed_after), 0)::BIGINT AS expired_points,
    coalesce(sum(credited) FILTER (earned_points IS NULL), 0)::BIGINT AS overflowed_points
FROM flown LEFT JOIN lapses USING (customer_id)
GROUP BY customer_id
