-- uses: unified_backfill
WITH versions AS (
    SELECT *, count(*) OVER (PARTITION BY transaction_ref, source_type) AS n
    FROM unified_backfill
    WHERE transaction_ref IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_ref, source_type ORDER BY arrived_at DESC, file_id DESC, record_no DESC
    ) = 1
), compared AS (
    SELECT transaction_ref, coalesce(t.n, 0) AS text_rows, coalesce(j.n, 0) AS json_rows,
        t.earned_points AS text_points, j.earned_points AS json_points,
        concat_ws(',',
            if(t.customer_id <> j.customer_id, 'customer_id', NULL),
            if(t.flight_no <> j.flight_no, 'flight_no', NULL),
            if(t.departure <> j.departure, 'departure', NULL),
            if(t.arrival <> j.arrival, 'arrival', NULL),
            if(t.transaction_date <> j.transaction_date, 'transaction_date', NULL),
            if(t.earned_points <> j.earned_points, 'earned_points', NULL),
            if(t.channel <> j.channel, 'channel', NULL)
        ) AS differing_fields
    FROM (FROM versions WHERE source_type = 'text') AS t
    FULL JOIN (FROM versions WHERE source_type = 'json') AS j USING (transaction_ref)
)
SELECT * EXCLUDE (differing_fields),
    CASE WHEN json_rows = 0 THEN 'text_only' WHEN text_rows = 0 THEN 'json_only'
        WHEN differing_fields <> '' THEN 'conflict' ELSE 'agree' END AS status,
    differing_fields
FROM compared
