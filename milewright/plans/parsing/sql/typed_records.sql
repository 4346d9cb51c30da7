SELECT * FROM nested_records
