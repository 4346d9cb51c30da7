-- uses: unified_backfill
WITH described AS (
    SELECT source_type, file_id IS NOT NULL AS is_landed,
        unnest(['channel', 'departure', 'arrival', 'points_digits']) AS aspect,
        unnest([
            lower(trim(channel, ' ')), upper(departure), upper(arrival),
            regexp_replace(earned_points::VARCHAR, '\d', '9', 'g')
        ]) AS value
    FROM (FROM unified_backfill UNION ALL BY NAME FROM processed_txns)
), counted AS (
    SELECT source_type, aspect, value, count(*) FILTER (NOT is_landed) AS earlier, count(*) FILTER (is_landed) AS later
    FROM described
    GROUP BY ALL
), shifts AS (
    SELECT *, (sum(earlier) OVER whole)::BIGINT AS stored_rows, (sum(later) OVER whole)::BIGINT AS landed_rows,
        later / landed_rows - earlier / stored_rows AS shift
    FROM counted
    WINDOW whole AS (PARTITION BY source_type, aspect)
)
SELECT source_type, aspect, stored_rows, landed_rows, sum(abs(shift)) / 2 AS distance,
    count(*) FILTER (earlier = 0) AS new_values,
    first(value ORDER BY abs(shift) DESC, value DESC NULLS LAST) AS top_value,
    first(shift ORDER BY abs(shift) DESC, value DESC NULLS LAST) AS top_shift
FROM shifts
WHERE stored_rows > 0 AND landed_rows > 0
GROUP BY ALL
