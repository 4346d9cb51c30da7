-- uses: current_with_extras
SELECT customer_id, count(*) AS transactions, coalesce(sum(earned_points), 0)::BIGINT AS earned_points,
    coalesce(sum(extra_points), 0)::BIGINT AS extra_points,
    min(transaction_date) AS first_date, max(transaction_date) AS last_date,
    count(DISTINCT (departure, arrival)) FILTER (departure IS NOT NULL AND arrival IS NOT NULL) AS routes
FROM current_with_extras
WHERE customer_id <> ''
GROUP BY customer_id
