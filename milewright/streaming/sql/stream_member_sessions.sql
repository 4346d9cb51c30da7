WITH events AS (
    SELECT *, received_at > lag(received_at) OVER (PARTITION BY customer_id ORDER BY received_at) + INTERVAL 4 HOURS
        AS after_gap
    FROM nested_records
    WHERE customer_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY customer_id ORDER BY received_at) AS session_no FROM events
)
SELECT customer_id, min(received_at) AS session_start, max(received_at) AS session_end, count(*) AS transactions,
    coalesce(sum(transaction_info.earned_points), 0)::BIGINT AS points
FROM numbered
GROUP BY customer_id, session_no
