-- The objects of each JSON file's first value as `doc`, or one null for a file that cannot be read.
WITH tokens AS (
    SELECT file_id, generate_subscripts(found, 1) AS place, unnest(found) AS token
    FROM (
        SELECT file_id, regexp_extract_all(ltrim(content, chr(65279)), '"(?:[^"\\]|\\.)*"|[^"\[\]{}]+|.') AS found
        FROM json_files
    )
), nested AS (
    SELECT *, sum((token IN ('[', '{'))::INT - (token IN (']', '}'))::INT) OVER (PARTITION BY file_id ORDER BY place)
        AS depth
    FROM tokens
), first_values AS (
    SELECT file_id, TRY_CAST(string_agg(token, '' ORDER BY place) AS JSON) AS doc
    FROM (
        FROM nested QUALIFY place <= min(place) FILTER (depth = 0 AND token IN (']', '}')) OVER (PARTITION BY file_id)
    )
    GROUP BY file_id
), listed AS (
    SELECT file_id, if(json_type(doc) = 'ARRAY', json_extract(doc, '$[*]'), [doc]) AS elements,
        if(len([e FOR e IN elements IF json_type(e) = 'OBJECT']) = len(elements), elements, [NULL]) AS docs
    FROM json_files LEFT JOIN first_values USING (file_id)
    WHERE regexp_matches(content, '[^\s\x{feff}]')
)
SELECT file_id, generate_subscripts(docs, 1)::INT AS record_no, unnest(docs) AS doc FROM listed
