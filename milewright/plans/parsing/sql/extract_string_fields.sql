-- uses: parsed_records
SELECT record_id, customer_id, flight_no, departure, arrival, transaction_ref, channel FROM parsed_records
