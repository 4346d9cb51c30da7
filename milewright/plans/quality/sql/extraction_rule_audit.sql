-- uses: parsed_records
-- Per field: whether it has a value, whether the first rule supplied it, and what any rule matched.
SELECT received_at::DATE AS received_date, field,
    CASE WHEN filled AND by_first THEN 'first_rule' WHEN filled THEN 'second_rule'
        WHEN written IS NOT NULL THEN 'invalid' ELSE 'no_match' END AS outcome,
    count(*) AS record_count
FROM parsed_records, LATERAL (VALUES
    ('customer_id', customer_id NOTNULL, customer_1 NOTNULL, customer_id),
    ('flight_no', flight_no NOTNULL, flight_1 NOTNULL, flight_no),
    ('departure', departure NOTNULL, true, departure),
    ('arrival', arrival NOTNULL, true, arrival),
    ('transaction_date', transaction_date NOTNULL, transaction_date::VARCHAR = date_1, coalesce(date_1, date_2)),
    ('earned_points', earned_points NOTNULL, points_1 NOTNULL, coalesce(points_1, points_2)),
    ('transaction_ref', transaction_ref NOTNULL, ref_1 NOTNULL, transaction_ref),
    ('channel', channel NOTNULL, channel_1 NOTNULL, channel)
) AS fields(field, filled, by_first, written)
WHERE record <> ''
GROUP BY ALL
