-- uses: dedup_transactions AS transactions, typed_bags
SELECT * FROM typed_bags
