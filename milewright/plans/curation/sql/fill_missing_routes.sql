WITH usual AS (
    SELECT upper(flight_no) AS flight, departure AS origin, arrival AS destination
    FROM processed_txns
    WHERE departure IS NOT NULL AND arrival IS NOT NULL
    GROUP BY 1, 2, 3
    QUALIFY 2 * count(*) > sum(count(*)) OVER (PARTITION BY flight)
), gaps AS (
    SELECT *, coalesce(coalesce(departure, origin) = origin AND coalesce(arrival, destination) = destination, false)
        AS filled
    FROM processed_txns LEFT JOIN usual ON upper(flight_no) = flight
    WHERE departure IS NULL OR arrival IS NULL
)
SELECT transaction_ref, customer_id, flight_no, transaction_date, if(filled, origin, departure) AS departure,
    if(filled, destination, arrival) AS arrival, filled
FROM gaps
