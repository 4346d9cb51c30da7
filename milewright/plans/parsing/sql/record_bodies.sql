SELECT record_id, received_at, body AS record FROM text_records
