-- uses: landed_files, file_ingest_manifest
SELECT source_type, file_id, first(file_id) OVER uploads AS original_file_id,
    (epoch_us(arrived_at) - epoch_us(first(arrived_at) OVER uploads)) // 1000000 AS delay_seconds,
    row_count AS extra_rows, points AS extra_points
FROM landed_files JOIN file_ingest_manifest USING (source_type, file_id)
WHERE content <> ''
WINDOW uploads AS (PARTITION BY source_type, content ORDER BY arrived_at, file_id)
QUALIFY file_id <> original_file_id
