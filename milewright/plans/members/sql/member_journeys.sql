-- uses: member_lines
WITH legs AS (
    SELECT *, row_number() OVER travel AS leg_no,
        upper(departure) = upper(lag(arrival) OVER travel) AND transaction_date - lag(transaction_date) OVER travel <= 1
            AS connects
    FROM member_lines
    WHERE departure IS NOT NULL AND arrival IS NOT NULL
    WINDOW travel AS (PARTITION BY customer_id ORDER BY transaction_date, loaded_at, transaction_ref)
), numbered AS (
    SELECT *, count(*) FILTER (connects IS NOT true) OVER (PARTITION BY customer_id ORDER BY leg_no) AS journey_no
    FROM legs
)
SELECT customer_id, journey_no, upper(arg_min(departure, leg_no)) AS origin,
    upper(arg_max(arrival, leg_no)) AS destination, arg_min(transaction_date, leg_no) AS start_date,
    arg_max(transaction_date, leg_no) AS end_date, count(*) AS legs, coalesce(sum(earned_points), 0)::BIGINT AS points
FROM numbered
GROUP BY customer_id, journey_no
