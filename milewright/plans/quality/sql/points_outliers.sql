WITH credits AS (
    SELECT transaction_ref, customer_id, upper(departure) AS departure, upper(arrival) AS arrival, earned_points
    FROM processed_txns
    WHERE earned_points IS NOT NULL
), routes AS (
    SELECT departure, arrival, sorted[(len(sorted) + 1) // 2] AS route_median,
        list_sort([abs(p::BIGINT - route_median) FOR p IN sorted])[(len(sorted) + 1) // 2] AS route_spread
    FROM (SELECT departure, arrival, list_sort(list(earned_points)) AS sorted FROM credits GROUP BY ALL)
    WHERE len(sorted) >= 10
)
SELECT *
FROM credits JOIN routes USING (departure, arrival)
WHERE abs(earned_points::BIGINT - route_median) > 6 * greatest(route_spread, 1)
