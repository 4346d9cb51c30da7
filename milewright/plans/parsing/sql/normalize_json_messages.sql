-- uses: accepted_messages AS objects, typed_objects AS nested, flattened_records
SELECT message_id, doc IS NOT NULL AS accepted,
    customer_id, flight_no, departure, arrival, transaction_date, earned_points, transaction_ref, channel,
    CASE WHEN accepted THEN
        json_object('additional_info', doc->'additional_info', 'promo_details', doc->'promo_details')::VARCHAR
    END AS additional_data,
    CASE WHEN accepted THEN 'json' END AS source_type
FROM flattened_records
