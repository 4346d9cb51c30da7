WITH RECURSIVE walk(message_id, received_at, path, doc) AS (
    SELECT DISTINCT message_id, received_at, NULL::VARCHAR, TRY_CAST(payload AS JSON) FROM json_messages
    UNION ALL
    SELECT message_id, received_at, concat_ws('.', walk.path, child.key), child.value
    FROM walk, json_each(walk.doc) AS child
    WHERE json_type(walk.doc) = 'OBJECT'
), found AS (
    SELECT path, count(DISTINCT message_id) AS message_count, min(received_at) AS first_seen,
        CASE WHEN json_type(doc) = 'VARCHAR' THEN 'string'
            WHEN json_type(doc) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE coalesce(lower(json_type(doc)), 'null') END AS json_type
    FROM walk
    WHERE path IS NOT NULL
    GROUP BY ALL
), declared(path, expected) AS (
    SELECT unnest(['flight_details', 'transaction_info', 'additional_info', 'promo_details']), 'object'
    UNION ALL SELECT unnest(['transaction_info.earned_points', 'promo_details.bonus_points']), 'number'
    UNION ALL SELECT 'additional_info.lounge_access', 'boolean'
    UNION ALL SELECT unnest([
        'customer_id', 'flight_details.flight_no', 'flight_details.departure', 'flight_details.arrival',
        'flight_details.date', 'transaction_info.transaction_ref', 'transaction_info.channel', 'additional_info.class',
        'additional_info.status', 'additional_info.baggage_allowance', 'promo_details.code_used'
    ]), 'string'
)
SELECT path, json_type, message_count, first_seen,
    CASE WHEN expected IS NULL THEN 'undeclared' WHEN json_type IN (expected, 'null') THEN 'ok' ELSE 'mismatch' END
        AS verdict
FROM found LEFT JOIN declared USING (path)
