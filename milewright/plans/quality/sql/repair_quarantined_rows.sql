-- uses: unified_backfill
WITH witnesses AS (
    SELECT transaction_ref, nullif(customer_id, '') AS member, transaction_date, earned_points
    FROM (FROM unified_backfill UNION ALL BY NAME FROM processed_txns)
    WHERE transaction_ref <> ''
), agreed AS (
    SELECT transaction_ref,
        if(count(DISTINCT member) = 1, any_value(member), NULL) AS known_member,
        if(count(DISTINCT transaction_date) = 1, any_value(transaction_date), NULL) AS known_date,
        if(count(DISTINCT earned_points) = 1, any_value(earned_points), NULL) AS known_points
    FROM witnesses
    GROUP BY transaction_ref
), filled AS (
    SELECT source_type, file_id, record_no, transaction_ref,
        coalesce(nullif(l.customer_id, ''), known_member) AS customer_id,
        coalesce(l.transaction_date, known_date) AS transaction_date,
        coalesce(l.earned_points, known_points) AS earned_points,
        concat_ws(',',
            if(coalesce(l.customer_id, '') = '' AND known_member IS NOT NULL, 'customer_id', NULL),
            if(l.transaction_date IS NULL AND known_date IS NOT NULL, 'transaction_date', NULL),
            if(l.earned_points IS NULL AND known_points IS NOT NULL, 'earned_points', NULL)
        ) AS repaired_fields
    FROM unified_backfill AS l JOIN agreed USING (transaction_ref)
)
SELECT *, customer_id IS NOT NULL AND transaction_date IS NOT NULL AND earned_points IS NOT NULL AS usable
FROM filled
WHERE repaired_fields <> ''
