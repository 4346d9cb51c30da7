-- uses: landed_files
SELECT sender, arrived_at AS silent_since, lead(arrived_at) OVER (PARTITION BY sender ORDER BY arrived_at) AS resumed_at
FROM (SELECT DISTINCT sender, arrived_at FROM landed_files WHERE sender IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(arrived_at) FROM landed_files)) > silent_since + INTERVAL 24 HOURS
