-- uses: member_lines
SELECT customer_id, upper(flight_no) AS flight_no, transaction_date, count(*) AS claims,
    first(transaction_ref ORDER BY loaded_at, transaction_ref) AS first_ref,
    coalesce(sum(earned_points), 0)::BIGINT AS total_points,
    total_points - first(coalesce(earned_points, 0) ORDER BY loaded_at, transaction_ref) AS excess_points
FROM member_lines
WHERE flight_no IS NOT NULL
GROUP BY 1, 2, 3
HAVING claims > 1
