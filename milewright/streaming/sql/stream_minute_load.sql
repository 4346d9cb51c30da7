-- uses: landed_files, file_ingest_manifest
SELECT date_trunc('minute', arrived_at) AS minute_start, source_type, count(*) AS file_count,
    sum(size_bytes)::BIGINT AS size_bytes, sum(row_count)::BIGINT AS row_count
FROM landed_files JOIN file_ingest_manifest USING (source_type, file_id)
GROUP BY 1, 2
