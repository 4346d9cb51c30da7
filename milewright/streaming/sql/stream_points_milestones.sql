WITH running AS (
    SELECT customer_id, loaded_at,
        sum(coalesce(earned_points, 0)) OVER (PARTITION BY customer_id ORDER BY loaded_at) AS so_far
    FROM processed_txns
    WHERE customer_id <> ''
)
SELECT customer_id, milestone, min(loaded_at) AS reached_at, arg_min(so_far, loaded_at)::BIGINT AS balance
FROM (SELECT *, unnest([25000, 50000, 100000]) AS milestone FROM running)
WHERE so_far >= milestone
GROUP BY customer_id, milestone
