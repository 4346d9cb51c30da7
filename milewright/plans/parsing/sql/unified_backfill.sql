-- uses: parsed_logs, file_objects AS objects, typed_objects AS nested, flattened_records
SELECT file_id, record_no, file_name, arrived_at, customer_id, flight_no, departure, arrival, transaction_date,
    earned_points, transaction_ref, channel, additional_data, source_type
FROM (
    SELECT * FROM parsed_logs
    UNION ALL BY NAME
    SELECT flattened_records.*, file_name, arrived_at FROM flattened_records JOIN json_files USING (file_id)
)
