SELECT * FROM processed_txns
