-- uses: typed_records AS nested, flattened_records
SELECT record_id, customer_id, flight_no, departure, arrival, transaction_date, earned_points, transaction_ref, channel,
    additional_data, source_type
FROM flattened_records
