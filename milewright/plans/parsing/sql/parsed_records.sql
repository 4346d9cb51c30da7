-- uses: record_bodies AS texts, parsed_texts
SELECT * FROM parsed_texts
