-- uses: current_with_extras, member_tier_history
SELECT h.tier, source_type, count(*) AS transactions, count(DISTINCT nullif(t.customer_id, '')) AS members,
    count(*) FILTER (lounge_access) AS lounge_rows, count(promo_code) AS promo_rows,
    coalesce(sum(extra_points), 0)::BIGINT AS extra_points
FROM current_with_extras AS t
LEFT JOIN member_tier_history AS h ON h.customer_id = t.customer_id
    AND transaction_date >= valid_from AND transaction_date < coalesce(valid_to, DATE 'infinity')
GROUP BY h.tier, source_type
