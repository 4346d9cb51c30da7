-- uses: unified_backfill
SELECT *,
    concat_ws(',',
        if(customer_id <> '', NULL, 'customer_id'),
        if(transaction_date IS NULL, 'transaction_date', NULL),
        if(earned_points IS NULL, 'earned_points', NULL),
        if(transaction_ref <> '', NULL, 'transaction_ref')
    ) AS missing_fields,
    coalesce(customer_id, flight_no, departure, arrival, transaction_ref, channel) IS NULL
        AND transaction_date IS NULL AND earned_points IS NULL AS unreadable
FROM unified_backfill
