-- The rows of `nested` with the canonical columns.
WITH dated AS (
    SELECT *, regexp_extract(
        flight_details.date, '(?s)^\s*(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?\s*$', ['y', 'm', 'd']
    ) AS parts
    FROM nested
)
SELECT * EXCLUDE (parts),
    flight_details.flight_no AS flight_no, flight_details.departure AS departure, flight_details.arrival AS arrival,
    CASE WHEN parts.y > '0000' THEN TRY_CAST(
        concat_ws('-', parts.y, if(parts.m = '', '1', parts.m), if(parts.d = '', '1', parts.d)) AS DATE
    ) END AS transaction_date,
    transaction_info.earned_points AS earned_points,
    transaction_info.transaction_ref AS transaction_ref,
    transaction_info.channel AS channel,
    json_merge_patch('{}', json_object('additional_info', additional_info, 'promo_details', promo_details))::VARCHAR
        AS additional_data,
    'json' AS source_type
FROM dated
