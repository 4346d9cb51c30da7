-- uses: member_tier_history
SELECT old.tier AS from_tier, new.tier AS to_tier, count(*) AS moves, count(DISTINCT old.customer_id) AS members,
    avg(old.valid_to - old.valid_from) AS mean_days_held
FROM member_tier_history AS old
JOIN member_tier_history AS new ON new.customer_id = old.customer_id AND new.valid_from = old.valid_to
GROUP BY old.tier, new.tier
