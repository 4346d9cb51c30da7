-- uses: parsed_records
SELECT record_id, received_at, customer_id, flight_no, departure, arrival, transaction_date, earned_points,
    transaction_ref, channel, additional_data, source_type
FROM parsed_records
WHERE record <> ''
