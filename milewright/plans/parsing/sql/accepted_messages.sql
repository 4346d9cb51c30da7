-- Every message, with its payload as `doc` if it is usable.
SELECT message_id, received_at,
    CASE WHEN json_type(parsed) = 'OBJECT'
        AND coalesce(json_type(parsed, '$.flight_details'), 'OBJECT') = 'OBJECT'
        AND coalesce(json_type(parsed, '$.transaction_info'), 'OBJECT') = 'OBJECT'
    THEN parsed END AS doc
FROM (SELECT *, TRY_CAST(payload AS JSON) AS parsed FROM json_messages)
