-- uses: member_lines
SELECT transaction_ref, customer_id, transaction_date, earned_points, row_number() OVER lines AS line_no,
    (sum(coalesce(earned_points, 0)) OVER lines)::BIGINT AS balance,
    (sum(coalesce(earned_points, 0)) OVER last_year)::BIGINT AS trailing_year_points
FROM member_lines
WINDOW lines AS (PARTITION BY customer_id ORDER BY transaction_date, transaction_ref),
    last_year AS (PARTITION BY customer_id ORDER BY transaction_date RANGE INTERVAL 364 DAYS PRECEDING)
