-- uses: read_json_documents
SELECT file_id, file_name, sender, arrived_at,
    CASE WHEN NOT regexp_matches(content, '^\x{feff}?\s*[\[{]') THEN 'not_a_document'
        WHEN json_valid(ltrim(content, chr(65279))) THEN 'impure_array' ELSE 'broken_syntax' END AS cause,
    content
FROM json_files SEMI JOIN (FROM read_json_documents WHERE unreadable) USING (file_id)
