-- uses: dedup_transactions
WITH months AS (
    SELECT date_trunc('month', transaction_date)::DATE AS txn_month, upper(departure) AS departure,
        upper(arrival) AS arrival, count(*) AS transactions, coalesce(sum(earned_points), 0)::BIGINT AS points
    FROM dedup_transactions
    WHERE transaction_date IS NOT NULL AND upper(departure) <> upper(arrival)
    GROUP BY 1, 2, 3
)
SELECT m.txn_month,
    (row_number() OVER (PARTITION BY m.txn_month ORDER BY m.transactions DESC, m.departure, m.arrival))::INT
        AS route_rank,
    m.departure, m.arrival, m.transactions, m.points, coalesce(p.transactions, 0) AS previous_transactions
FROM months AS m
LEFT JOIN months AS p
    ON p.departure = m.departure AND p.arrival = m.arrival AND p.txn_month + INTERVAL 1 MONTH = m.txn_month
QUALIFY route_rank <= 10
