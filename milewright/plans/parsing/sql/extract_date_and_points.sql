-- uses: parsed_records
SELECT record_id, transaction_date, earned_points FROM parsed_records
