SELECT *, coalesce(strftime(transaction_date, '%Y-%m'), 'unknown') AS txn_month FROM processed_txns
