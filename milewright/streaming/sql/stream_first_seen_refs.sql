-- uses: unified_backfill
SELECT * EXCLUDE (file_name, arrived_at)
FROM unified_backfill ANTI JOIN processed_txns USING (transaction_ref)
QUALIFY transaction_ref IS NULL
    OR row_number() OVER (PARTITION BY transaction_ref ORDER BY arrived_at, source_type, file_id, record_no) = 1
