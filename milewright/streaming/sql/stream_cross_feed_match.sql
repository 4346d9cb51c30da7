-- uses: unified_backfill
SELECT t.transaction_ref, t.file_id AS text_file_id, t.record_no AS text_record_no, t.earned_points AS text_points,
    j.file_id AS json_file_id, j.record_no AS json_record_no, j.earned_points AS json_points
FROM (FROM unified_backfill WHERE source_type = 'text' AND transaction_ref IS NOT NULL) AS t
LEFT JOIN (FROM unified_backfill WHERE source_type = 'json') AS j ON j.transaction_ref = t.transaction_ref
    AND j.arrived_at BETWEEN t.arrived_at - INTERVAL 48 HOURS AND t.arrived_at + INTERVAL 48 HOURS
