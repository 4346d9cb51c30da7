-- The rows of `texts` with what each rule captures from their `record`, and the canonical columns.
WITH captured AS (
    SELECT *,
        regexp_extract_all(record, 'Customer ID[\s\pZ]*[=:][\s\pZ]*(\p{Nd}+)', 1)[1] AS customer_1,
        regexp_extract_all(record, 'Customer[\s\pZ]+(\p{Nd}+)', 1)[1] AS customer_2,
        regexp_extract_all(record, '(?i)Flight No[=:][\s\pZ]*([A-Z0-9]+)', 1)[1] AS flight_1,
        regexp_extract_all(record, '(?i)flight[\s\pZ]+([A-Z0-9]+)', 1)[1] AS flight_2,
        regexp_extract_all(record, 'Departure[=:][\s\pZ]*([A-Z]{3})', 1)[1] AS departure,
        regexp_extract_all(record, 'Arrival[=:][\s\pZ]*([A-Z]{3})', 1)[1] AS arrival,
        regexp_extract_all(record, 'Date[=:][\s\pZ]*(\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2})', 1)[1] AS date_1,
        regexp_extract_all(record, 'on[\s\pZ]+(\p{Nd}{4}-\p{Nd}{2}-\p{Nd}{2})', 1)[1] AS date_2,
        regexp_extract_all(record, '(?i)Earned Points[=:][\s\pZ]*(\p{Nd}+)', 1)[1] AS points_1,
        regexp_extract_all(record, '(?i)Earned[\s\pZ]+(\p{Nd}+)[\s\pZ]+points', 1)[1] AS points_2,
        regexp_extract_all(record, 'Transaction Ref[=:][\s\pZ]*(TXN-\p{Nd}+-[A-Z]+)', 1)[1] AS ref_1,
        regexp_extract_all(record, 'TXREF[\s\pZ]*=[\s\pZ]*(TXN-\p{Nd}+-[A-Z]+)', 1)[1] AS ref_2,
        regexp_extract_all(record, 'Channel[=:][\s\pZ]*([\pL\pN_]+)', 1)[1] AS channel_1,
        regexp_extract_all(record, 'Source[\s\pZ]*=[\s\pZ]*([\pL\pN_]+)', 1)[1] AS channel_2,
        MAP {
            'tier_status': regexp_extract_all(record, 'Tier Status[\s\pZ]*:[\s\pZ]*([\pL\pN_]+)', 1),
            'additional_miles': regexp_extract_all(record, 'Additional Miles[\s\pZ]*=[\s\pZ]*(\p{Nd}+)', 1),
            'special_request': regexp_extract_all(record, 'Special Request[\s\pZ]*:[\s\pZ]*([^,\n]+)', 1),
            'seat_location': regexp_extract_all(record, 'Seat Location[\s\pZ]*:[\s\pZ]*([^,\n]+)', 1),
            'co_branded_card': regexp_extract_all(record, 'Co-branded Card Used[\s\pZ]*:[\s\pZ]*([\pL\pN_]+)', 1),
            'booking_class': regexp_extract_all(record, 'Booking Class[\s\pZ]*:[\s\pZ]*([^,\n]+)', 1),
            'fare_paid': regexp_extract_all(record, 'Fare Paid[\s\pZ]*=[\s\pZ]*([^,\n]+)', 1),
            'miles_multiplier': regexp_extract_all(record, 'Miles Multiplier[\s\pZ]*:[\s\pZ]*([^,\n]+)', 1),
            'special_service': regexp_extract_all(record, 'Special_Service_Request[\s\pZ]*:[\s\pZ]*([^,\n]+)', 1),
            'premium_membership': regexp_extract_all(record, 'Premium Membership[\s\pZ]*=[\s\pZ]*([\pL\pN_]+)', 1),
            'seat_changed': regexp_extract_all(record, 'Seat Changed[\s\pZ]*:[\s\pZ]*([^,\n]+)', 1),
            'wifi_package': regexp_extract_all(record, 'WiFi Package[\s\pZ]*\|[\s\pZ]*([^,\n]+)', 1),
            'feedback_rating': regexp_extract_all(record, 'Feedback Rating[\s\pZ]*:[\s\pZ]*([^,\n]+)', 1),
            'partner': regexp_extract_all(record, 'PARTNER[\s\pZ]*:[\s\pZ]*([^,\n|]+)', 1),
            'booking_notes': regexp_extract_all(record, 'Booking Notes[\s\pZ]*:[\s\pZ]*([^,\n]+)', 1),
            'status_match': regexp_extract_all(record, 'Status Match Request[\s\pZ]*\|[\s\pZ]*([^,\n]+)', 1),
            'agent_comment': regexp_extract_all(record, 'Agent Comment[\s\pZ]*:[\s\pZ]*([^,\n]+)', 1),
            'lounge_access': if(regexp_matches(record, 'lounge access[\s\pZ]*\.'), ['Yes'], []),
            'anniversary_bonus': if(contains(record, 'anniversary bonus'), ['Yes'], [])
        } AS attributes
    FROM texts
)
SELECT * EXCLUDE (attributes),
    coalesce(customer_1, customer_2) AS customer_id,
    coalesce(flight_1, flight_2) AS flight_no,
    [TRY_CAST(d AS DATE) FOR d IN [date_1, date_2] IF TRY_CAST(d AS DATE) >= DATE '0001-01-01'][1] AS transaction_date,
    TRY_CAST(coalesce(points_1, points_2) AS INT) AS earned_points,
    coalesce(ref_1, ref_2) AS transaction_ref,
    coalesce(channel_1, channel_2) AS channel,
    to_json(map_from_entries([
        (found.key, regexp_replace(found.value[1], '^[\s\pZ]+|[\s\pZ]+$', '', 'g'))
        FOR found IN map_entries(attributes) IF len(found.value) > 0
    ]))::VARCHAR AS additional_data,
    'text' AS source_type
FROM captured
