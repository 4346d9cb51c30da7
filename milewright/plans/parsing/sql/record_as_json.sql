-- uses: parsed_records
SELECT record_id,
    CASE WHEN record <> '' THEN json_merge_patch('{}', json_object(
        'customer_id', customer_id, 'flight_no', flight_no, 'departure', departure, 'arrival', arrival,
        'transaction_date', transaction_date,
        'earned_points', regexp_extract_all(coalesce(points_1, points_2), '^0*([0-9]+)$', 1)[1]::JSON,
        'transaction_ref', transaction_ref, 'channel', channel,
        'additional_data', additional_data, 'source_type', source_type
    ))::VARCHAR END AS transaction_json
FROM parsed_records
