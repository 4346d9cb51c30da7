-- uses: parsed_records
SELECT record_id, additional_data FROM parsed_records
