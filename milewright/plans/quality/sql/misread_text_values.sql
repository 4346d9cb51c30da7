-- uses: parsed_logs
-- Each label with its separator; `rank` orders the labels of one field, and `stop` is set for phrases.
WITH labels(field, rank, label, stop) AS (VALUES
    ('customer_id', 1, 'Customer ID~[=:]', NULL),
    ('flight_no', 1, '(?i)Flight No~[=:]', NULL),
    ('departure', 1, 'Departure~[=:]', NULL),
    ('arrival', 1, 'Arrival~[=:]', NULL),
    ('earned_points', 1, '(?i)Earned Points~[=:]', NULL),
    ('transaction_ref', 1, 'Transaction Ref~[=:]', NULL),
    ('transaction_ref', 2, 'TXREF~=', NULL),
    ('channel', 1, 'Channel~[=:]', NULL),
    ('channel', 2, 'Source~=', NULL),
    ('tier_status', 1, 'Tier Status~:', NULL),
    ('additional_miles', 1, 'Additional Miles~=', NULL),
    ('special_request', 1, 'Special Request~:', '\n'),
    ('seat_location', 1, 'Seat Location~:', '\n'),
    ('co_branded_card', 1, 'Co-branded Card Used~:', NULL),
    ('booking_class', 1, 'Booking Class~:', '\n'),
    ('fare_paid', 1, 'Fare Paid~=', '\n'),
    ('miles_multiplier', 1, 'Miles Multiplier~:', '\n'),
    ('special_service', 1, 'Special_Service_Request~:', '\n'),
    ('premium_membership', 1, 'Premium Membership~=', NULL),
    ('seat_changed', 1, 'Seat Changed~:', '\n'),
    ('wifi_package', 1, 'WiFi Package~\|', '\n'),
    ('feedback_rating', 1, 'Feedback Rating~:', '\n'),
    ('partner', 1, 'PARTNER~:', '\|'),
    ('booking_notes', 1, 'Booking Notes~:', '\n'),
    ('status_match', 1, 'Status Match Request~\|', '\n'),
    ('agent_comment', 1, 'Agent Comment~:', '\n')
), beside AS (
    SELECT file_id, record_no, field, rank,
        coalesce(additional_data->>field, json_object(
            'customer_id', customer_id, 'flight_no', flight_no, 'departure', departure, 'arrival', arrival,
            'earned_points', coalesce(points_1, points_2), 'transaction_ref', transaction_ref, 'channel', channel
        )->>field) AS read_value,
        regexp_extract_all(record, replace(label, '~', '[\s\pZ]*') || '[\t\p{Zs}]*((?s:.*))', 1)[1] AS rest,
        CASE WHEN stop IS NULL THEN rtrim(regexp_extract(rest, '^([^\s\pZ|,;]|,\p{Nd})*'), '.') ELSE regexp_replace(
            rest, '(?s)[\s\pZ]*(' || stop || '|,[\t\p{Zs}]*[A-Za-z][A-Za-z_ -]*[:=|]|,?\r?(\n|\z)).*', ''
        ) END AS written
    FROM parsed_logs, labels
)
SELECT file_id, record_no, field, read_value, arg_min(written, rank) AS written_value,
    if(starts_with(written_value, read_value), 'cut_short', 'taken_from_elsewhere') AS problem
FROM beside
GROUP BY file_id, record_no, field, read_value
HAVING read_value <> written_value
