-- uses: landed_files, judged_rows
WITH windowed AS (
    SELECT sender, missing_fields,
        time_bucket(INTERVAL 6 HOURS, f.arrived_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM judged_rows JOIN landed_files AS f USING (source_type, file_id)
)
SELECT sender, window_start, count(*) AS row_count, count(*) FILTER (missing_fields <> '') AS bad_rows,
    row_count >= 10 AND 4 * bad_rows > row_count AS alert
FROM windowed
GROUP BY sender, window_start
