WITH flights AS (
    SELECT customer_id, transaction_date,
        date_trunc('month', min(transaction_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM processed_txns
    WHERE customer_id <> '' AND transaction_date <= loaded_at::DATE
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM flights GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, transaction_date)::INT AS months_since,
    count(DISTINCT customer_id) AS active_members, cohort_size, active_members / cohort_size AS retention
FROM flights JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
