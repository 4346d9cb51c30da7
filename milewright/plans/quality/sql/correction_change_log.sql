-- uses: parsed_logs, dedup_transactions
WITH versions AS (
    SELECT *, struct_pack(
        origin, customer_id, flight_no, departure, arrival, transaction_date, earned_points, channel
    ) AS version
    FROM (
        SELECT 'landed' AS origin, * FROM parsed_logs
        UNION ALL BY NAME
        SELECT 'stored' AS origin, * FROM dedup_transactions
    )
    WHERE transaction_ref IS NOT NULL
), linked AS (
    SELECT *, lag(version) OVER (PARTITION BY transaction_ref ORDER BY arrived_at NULLS FIRST, file_id, record_no)
        AS was
    FROM versions
)
SELECT file_id, record_no, transaction_ref, coalesce(was.origin, 'none') AS predecessor,
    was.earned_points AS old_points, earned_points AS new_points,
    CASE WHEN was.origin IS NOT NULL THEN concat_ws(',',
        if(was.customer_id IS DISTINCT FROM customer_id, 'customer_id', NULL),
        if(was.flight_no IS DISTINCT FROM flight_no, 'flight_no', NULL),
        if(was.departure IS DISTINCT FROM departure, 'departure', NULL),
        if(was.arrival IS DISTINCT FROM arrival, 'arrival', NULL),
        if(was.transaction_date IS DISTINCT FROM transaction_date, 'transaction_date', NULL),
        if(was.earned_points IS DISTINCT FROM earned_points, 'earned_points', NULL),
        if(was.channel IS DISTINCT FROM channel, 'channel', NULL)
    ) END AS changed_fields
FROM linked
WHERE contains(record, '*RECORD MODIFIED*')
