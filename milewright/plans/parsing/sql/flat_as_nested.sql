-- Flat messages laid out like nested records, so that the same typing and date rules apply to them.
SELECT message_id, flat, json_object(
    'customer_id', flat->'$.customer_id',
    'flight_details', json_object(
        'flight_no', flat->'$.flight_no', 'departure', flat->'$.departure', 'arrival', flat->'$.arrival',
        'date', flat->'$.transaction_date'
    ),
    'transaction_info', flat
) AS doc
FROM (SELECT message_id, TRY_CAST(payload AS JSON) AS flat FROM flat_messages WHERE payload IS NOT NULL)
