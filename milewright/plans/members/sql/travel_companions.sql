WITH seats AS (
    SELECT DISTINCT customer_id, upper(flight_no) AS flight, transaction_date, upper(departure) AS origin,
        upper(arrival) AS destination
    FROM processed_txns
    WHERE customer_id <> ''
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_flights,
    count(DISTINCT transaction_date) AS shared_days, min(transaction_date) AS first_date,
    max(transaction_date) AS last_date
FROM seats AS a JOIN seats AS b USING (flight, transaction_date, origin, destination)
WHERE a.customer_id < b.customer_id
GROUP BY 1, 2
HAVING shared_days >= 3
