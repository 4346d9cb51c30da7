-- uses: judged_rows
SELECT source_type, file_id, record_no, file_name, missing_fields, unreadable
FROM judged_rows
WHERE missing_fields <> ''
