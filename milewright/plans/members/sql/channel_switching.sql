-- uses: member_lines
WITH steps AS (
    SELECT customer_id, lower(trim(channel, ' ')) AS to_channel,
        lag(to_channel) OVER (PARTITION BY customer_id ORDER BY transaction_date, loaded_at, transaction_ref)
            AS from_channel
    FROM member_lines
    WHERE channel IS NOT NULL
)
SELECT from_channel, to_channel, count(*) AS moves, count(DISTINCT customer_id) AS members,
    count(*) / sum(count(*)) OVER (PARTITION BY from_channel) AS share
FROM steps
WHERE from_channel IS NOT NULL
GROUP BY from_channel, to_channel
