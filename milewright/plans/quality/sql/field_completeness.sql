WITH cells AS (
    SELECT source_type, date_trunc('month', loaded_at)::DATE AS load_month, unnest(map_entries(MAP {
        'customer_id': customer_id, 'flight_no': flight_no, 'departure': departure, 'arrival': arrival,
        'transaction_date': transaction_date::VARCHAR, 'earned_points': earned_points::VARCHAR,
        'transaction_ref': transaction_ref, 'channel': channel
    })) AS cell
    FROM processed_txns
)
SELECT source_type, load_month, cell.key AS field, count(*) AS row_count,
    count(*) FILTER (cell.value IS NULL) AS null_count, count(*) FILTER (cell.value = '') AS empty_count,
    count(*) FILTER (cell.value <> '') / count(*) AS filled_share
FROM cells
GROUP BY ALL
