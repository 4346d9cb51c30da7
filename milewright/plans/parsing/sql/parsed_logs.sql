-- uses: split_log_records AS texts, parsed_texts
SELECT parsed_texts.*, file_name, sender, arrived_at FROM parsed_texts JOIN text_files USING (file_id)
