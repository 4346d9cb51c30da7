-- uses: flatten_nested_records, conform_flat_messages
SELECT 'stored' AS feed, * FROM processed_txns
UNION ALL BY NAME
SELECT 'nested' AS feed, * FROM flatten_nested_records
UNION ALL BY NAME
SELECT 'flat' AS feed, * FROM conform_flat_messages
