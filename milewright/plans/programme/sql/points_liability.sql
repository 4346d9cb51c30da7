-- uses: dedup_transactions
WITH flown AS (
    SELECT customer_id, transaction_date, coalesce(sum(nullif(earned_points, 2147483647)), 0) AS points,
        sum(earned_points) FILTER (earned_points = 2147483647) AS overflowed,
        (transaction_date + INTERVAL 12 MONTHS)::DATE AS good_until
    FROM dedup_transactions
    WHERE customer_id <> '' AND transaction_date < DATE '2025-01-01'
    GROUP BY customer_id, transaction_date
), lapses AS (
    SELECT customer_id, transaction_date, good_until
    FROM flown AS f
    WHERE good_until <= DATE '2025-01-01' AND NOT EXISTS (
        FROM flown AS later
        WHERE later.customer_id = f.customer_id
            AND later.transaction_date > f.transaction_date AND later.transaction_date < f.good_until
    )
), lives AS (
    SELECT points, overflowed, date_trunc('month', f.transaction_date)::DATE AS earned_in,
        date_trunc('month', l.good_until - 1)::DATE AS expired_in
    FROM flown AS f
    ASOF LEFT JOIN lapses AS l ON f.customer_id = l.customer_id AND f.transaction_date <= l.transaction_date
)
SELECT month,
    coalesce(sum(points) FILTER (earned_in < month AND coalesce(expired_in >= month, true)), 0)::BIGINT
        AS opening_points,
    coalesce(sum(points) FILTER (earned_in = month), 0)::BIGINT AS earned_points,
    coalesce(sum(points) FILTER (expired_in = month), 0)::BIGINT AS expired_points,
    coalesce(sum(points) FILTER (coalesce(expired_in > month, true)), 0)::BIGINT AS closing_points,
    coalesce(sum(overflowed) FILTER (earned_in = month), 0)::BIGINT AS overflowed_points
FROM (SELECT unnest(range(min(earned_in), DATE '2025-01-01', INTERVAL 1 MONTH))::DATE AS month FROM lives)
JOIN lives ON earned_in <= month
GROUP BY month
