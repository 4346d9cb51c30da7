-- uses: merged_pieces AS texts, parsed_texts
SELECT file_id, record_no, piece_no,
    customer_id, flight_no, departure, arrival, transaction_date, earned_points, transaction_ref, channel
FROM parsed_texts
