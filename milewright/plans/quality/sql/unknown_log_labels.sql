WITH lines AS (
    SELECT file_id, sender, arrived_at,
        regexp_extract(unnest(string_split(content, chr(10))), '^[ \t]*([A-Za-z][A-Za-z_ -]*?)[ \t]*[:=|]', 1) AS label
    FROM text_files
)
SELECT label, count(*) AS line_count, count(DISTINCT file_id) AS file_count, count(DISTINCT sender) AS sender_count,
    min(arrived_at) AS first_seen
FROM lines
WHERE lower(label) NOT IN ('', 'flight no', 'earned points') AND label NOT IN (
    'Customer ID', 'Departure', 'Arrival', 'Date', 'Transaction Ref', 'TXREF', 'Channel', 'Source',
    'Tier Status', 'Additional Miles', 'Special Request', 'Seat Location', 'Co-branded Card Used', 'Booking Class',
    'Fare Paid', 'Miles Multiplier', 'Special_Service_Request', 'Premium Membership', 'Seat Changed', 'WiFi Package',
    'Feedback Rating', 'PARTNER', 'Booking Notes', 'Status Match Request', 'Agent Comment'
)
GROUP BY label
