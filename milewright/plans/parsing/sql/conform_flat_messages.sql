-- uses: flat_as_nested AS objects, typed_objects AS nested, flattened_records
SELECT message_id, customer_id, flight_no, departure, arrival, transaction_date, earned_points, transaction_ref,
    channel, flat->>'$.additional_data' AS additional_data, flat->>'$.source_type' AS source_type
FROM flattened_records
