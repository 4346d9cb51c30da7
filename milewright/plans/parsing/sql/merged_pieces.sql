-- uses: split_log_records
-- A piece is one mention of a member and the text up to the next; the first piece also has the text before it.
WITH mentioned AS (
    SELECT file_id, record_no,
        regexp_extract_all(record, 'Customer(?: ID[\s\pZ]*[=:][\s\pZ]*|[\s\pZ]+)\p{Nd}+') AS mentions,
        regexp_split_to_array(record, 'Customer(?: ID[\s\pZ]*[=:][\s\pZ]*|[\s\pZ]+)\p{Nd}+') AS gaps
    FROM split_log_records
)
SELECT file_id, record_no, n::INT AS piece_no, if(n = 1, gaps[1], '') || mentions[n] || gaps[n + 1] AS record
FROM mentioned, unnest(generate_series(1, len(mentions))) AS numbers(n)
WHERE len(mentions) > 1
