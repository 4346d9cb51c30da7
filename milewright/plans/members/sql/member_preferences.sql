-- uses: current_with_extras
WITH aspects AS (
    SELECT customer_id, unnest(['channel', 'departure', 'arrival', 'cabin']) AS aspect,
        unnest([lower(trim(channel, ' ')), upper(departure), upper(arrival), cabin]) AS value
    FROM current_with_extras
    WHERE customer_id <> ''
)
SELECT customer_id, aspect, first(value ORDER BY n DESC, value) AS favourite, max(n) AS favourite_count,
    sum(n)::BIGINT AS known_count, count(*) AS distinct_values
FROM (SELECT *, count(*) AS n FROM aspects WHERE value IS NOT NULL GROUP BY ALL)
GROUP BY ALL
