-- uses: dedup_transactions
SELECT * FROM dedup_transactions
WHERE customer_id <> '' AND transaction_date IS NOT NULL AND transaction_ref IS NOT NULL
