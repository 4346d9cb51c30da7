SELECT *, if(transaction_ref IS NULL, 1, count(*) OVER (PARTITION BY transaction_ref)) AS versions
FROM processed_txns
QUALIFY transaction_ref IS NULL OR 1 = row_number() OVER (
    PARTITION BY transaction_ref
    ORDER BY loaded_at DESC, customer_id DESC NULLS LAST, flight_no DESC NULLS LAST, departure DESC NULLS LAST,
        arrival DESC NULLS LAST, transaction_date DESC NULLS LAST, earned_points DESC NULLS LAST,
        channel DESC NULLS LAST, additional_data DESC, source_type DESC
)
