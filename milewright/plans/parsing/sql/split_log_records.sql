-- The stripped, non-empty pieces between markers, or the whole content if there are none.
WITH cut AS (
    SELECT file_id, content, regexp_split_to_array(
        content,
        '(?i)---[\s\pZ]*(?:End of Transaction|Loyalty Transaction Log Start)[\s\pZ]*---|\*PARTIAL DATA\*'
    ) AS pieces
    FROM text_files
    WHERE content <> ''
), stripped AS (
    SELECT file_id, content,
        list_filter([regexp_replace(p, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') FOR p IN pieces], lambda p: p <> '')
            AS records
    FROM cut
), listed AS (
    SELECT file_id, if(len(records) > 0, records, [content]) AS records FROM stripped
)
SELECT file_id, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS record FROM listed
