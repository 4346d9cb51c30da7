WITH RECURSIVE routes AS (
    SELECT DISTINCT upper(departure) AS here, upper(arrival) AS there FROM processed_txns WHERE here <> there
), paths(origin, destination, legs) USING KEY (origin, destination) AS (
    SELECT here, there, 1 FROM routes
    UNION ALL
    SELECT DISTINCT p.origin, there, p.legs + 1
    FROM paths AS p
    JOIN routes ON here = p.destination
    ANTI JOIN recurring.paths AS known ON known.origin = p.origin AND known.destination = there
    WHERE there <> p.origin
)
SELECT * FROM paths
