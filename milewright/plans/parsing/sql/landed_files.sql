SELECT 'text' AS source_type, * FROM text_files
UNION ALL BY NAME
SELECT 'json' AS source_type, * FROM json_files
