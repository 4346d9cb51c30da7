-- uses: current_with_extras
SELECT fare_currency, cabin, count(*) AS transactions, sum(fare_amount)::DECIMAL(24, 2) AS fare_total,
    sum(earned_points)::BIGINT AS points, points / fare_total::DOUBLE AS points_per_unit
FROM current_with_extras
WHERE fare_amount > 0 AND earned_points IS NOT NULL
GROUP BY fare_currency, cabin
