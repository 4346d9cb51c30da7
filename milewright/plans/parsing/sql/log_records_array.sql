-- uses: split_log_records
SELECT file_id,
    coalesce(list(record ORDER BY record_no) FILTER (record IS NOT NULL), []) AS records,
    count(record)::INT AS record_count
FROM text_files LEFT JOIN split_log_records USING (file_id)
GROUP BY file_id
