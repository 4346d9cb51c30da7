SELECT transaction_date,
    count(*) FILTER (NOT late) AS on_time_rows,
    coalesce(sum(earned_points) FILTER (NOT late), 0)::BIGINT AS on_time_points,
    count(*) FILTER (late) AS late_rows,
    coalesce(sum(earned_points) FILTER (late), 0)::BIGINT AS late_points
FROM (SELECT *, loaded_at::DATE - transaction_date > 7 AS late FROM processed_txns)
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date
