-- uses: member_journeys
SELECT origin, destination, count(*) AS journeys, count(DISTINCT customer_id) AS members, avg(legs) AS mean_legs,
    sum(points)::BIGINT AS points
FROM member_journeys
WHERE origin <> destination
    AND NOT EXISTS (FROM processed_txns WHERE upper(departure) = origin AND upper(arrival) = destination)
GROUP BY origin, destination
