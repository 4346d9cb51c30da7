WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY airport) AS visitors, count(DISTINCT customer_id) OVER () AS n
    FROM (SELECT DISTINCT customer_id, upper(arrival) AS airport FROM processed_txns)
    WHERE customer_id <> '' AND airport IS NOT NULL
)
SELECT a.airport AS airport_a, b.airport AS airport_b, count(*) AS members_both, a.visitors AS members_a,
    b.visitors AS members_b, count(*) * a.n / (a.visitors * b.visitors) AS lift
FROM visits AS a JOIN visits AS b ON a.customer_id = b.customer_id AND a.airport < b.airport
GROUP BY a.airport, b.airport, a.visitors, b.visitors, a.n
HAVING members_both >= 5
