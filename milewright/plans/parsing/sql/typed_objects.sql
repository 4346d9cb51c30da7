-- The rows of `objects` with their `doc` read into the declared nested schema.
SELECT *,
    doc->>'$.customer_id' AS customer_id,
    CASE WHEN json_type(doc, '$.flight_details') = 'OBJECT' THEN {
        'flight_no': doc->>'$.flight_details.flight_no',
        'departure': doc->>'$.flight_details.departure',
        'arrival': doc->>'$.flight_details.arrival',
        'date': doc->>'$.flight_details.date'
    } END AS flight_details,
    CASE WHEN json_type(doc, '$.transaction_info') = 'OBJECT' THEN {
        'earned_points': CASE WHEN json_type(doc, '$.transaction_info.earned_points') LIKE '%BIGINT'
            THEN TRY_CAST(doc->>'$.transaction_info.earned_points' AS INT) END,
        'transaction_ref': doc->>'$.transaction_info.transaction_ref',
        'channel': doc->>'$.transaction_info.channel'
    } END AS transaction_info,
    CASE WHEN json_type(doc, '$.additional_info') = 'OBJECT' THEN {
        'class': doc->>'$.additional_info.class',
        'status': doc->>'$.additional_info.status',
        'baggage_allowance': doc->>'$.additional_info.baggage_allowance',
        'lounge_access': CASE WHEN json_type(doc, '$.additional_info.lounge_access') = 'BOOLEAN'
            THEN (doc->>'$.additional_info.lounge_access') = 'true' END
    } END AS additional_info,
    CASE WHEN json_type(doc, '$.promo_details') = 'OBJECT' THEN {
        'code_used': doc->>'$.promo_details.code_used',
        'bonus_points': CASE WHEN json_type(doc, '$.promo_details.bonus_points') LIKE '%BIGINT'
            THEN TRY_CAST(doc->>'$.promo_details.bonus_points' AS INT) END
    } END AS promo_details
FROM objects
