-- uses: current_with_extras
WITH taken AS (
    SELECT *, min(transaction_date) OVER (PARTITION BY customer_id, promo_code) AS first_use
    FROM current_with_extras
    WHERE customer_id <> '' AND transaction_date IS NOT NULL
), judged AS (
    SELECT *, EXISTS (
        FROM taken AS later
        WHERE later.customer_id = used.customer_id AND later.transaction_date - used.first_use BETWEEN 30 AND 120
    ) AS came_back
    FROM taken AS used
    WHERE promo_code IS NOT NULL
)
SELECT promo_code, count(*) AS uses, count(DISTINCT customer_id) AS members,
    coalesce(sum(bonus_points), 0)::BIGINT AS bonus_points, coalesce(sum(earned_points), 0)::BIGINT AS earned_points,
    count(DISTINCT customer_id) FILTER (came_back) AS returning_members
FROM judged
GROUP BY promo_code
