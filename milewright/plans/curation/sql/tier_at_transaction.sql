-- uses: member_tier_history
SELECT transaction_ref, t.customer_id, transaction_date, earned_points, source_type, tier, valid_from AS tier_since
FROM processed_txns AS t
LEFT JOIN member_tier_history AS h ON h.customer_id = t.customer_id
    AND transaction_date >= valid_from AND transaction_date < coalesce(valid_to, DATE 'infinity')
