-- uses: normalize_json_messages
SELECT date_trunc('hour', received_at) AS hour_start, lower(trim(channel, ' ')) AS channel, count(*) AS transactions,
    coalesce(sum(earned_points), 0)::BIGINT AS points
FROM (SELECT DISTINCT * FROM normalize_json_messages WHERE accepted)
JOIN (SELECT DISTINCT message_id, received_at FROM json_messages) USING (message_id)
GROUP BY 1, 2
