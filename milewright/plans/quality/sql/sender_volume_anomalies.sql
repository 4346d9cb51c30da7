-- uses: landed_files
WITH files AS (
    SELECT sender, arrived_at::DATE AS day FROM landed_files
), calendar AS (
    SELECT sender, unnest(generate_series(min(day), (SELECT max(day) FROM files), INTERVAL 1 DAY))::DATE AS day
    FROM files
    WHERE sender IS NOT NULL
    GROUP BY sender
), days AS (
    SELECT sender, calendar.day, count(files.day) AS file_count FROM calendar LEFT JOIN files USING (sender, day)
    GROUP BY ALL
), compared AS (
    SELECT sender, days.day AS arrival_date, days.file_count, avg(earlier.file_count) AS usual_files
    FROM days JOIN days AS earlier USING (sender)
    WHERE days.day - earlier.day BETWEEN 1 AND 14
    GROUP BY ALL
    HAVING count(*) = 14
)
SELECT *, if(file_count > usual_files, 'surge', 'drop') AS anomaly
FROM compared
WHERE abs(2 * sqrt(file_count + 0.375) - 2 * sqrt(usual_files + 0.375)) > 3
