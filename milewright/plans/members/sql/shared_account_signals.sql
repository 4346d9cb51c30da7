-- uses: dedup_transactions
WITH RECURSIVE legs AS (
    SELECT DISTINCT customer_id, transaction_date, upper(flight_no), upper(departure) AS leaves, upper(arrival) AS lands
    FROM dedup_transactions
    WHERE customer_id <> '' AND transaction_date IS NOT NULL AND flight_no IS NOT NULL AND leaves <> lands
), reach AS (
    SELECT customer_id, transaction_date, leaves, leaves AS reached FROM legs
    UNION
    SELECT customer_id, transaction_date, reach.leaves, if(reached = lands, legs.leaves, lands)
    FROM reach JOIN legs USING (customer_id, transaction_date)
    WHERE reached IN (legs.leaves, lands)
), starts AS (
    SELECT customer_id, transaction_date, leaves, true AS starter FROM legs
    EXCEPT ALL
    SELECT customer_id, transaction_date, lands, true FROM legs
), networks AS (
    SELECT customer_id, transaction_date, network, greatest(count(starter), 1) AS needed
    FROM (SELECT customer_id, transaction_date, leaves, min(reached) AS network FROM reach GROUP BY ALL)
    LEFT JOIN starts USING (customer_id, transaction_date, leaves)
    GROUP BY ALL
), shared AS (
    SELECT customer_id, transaction_date, sum(needed)::BIGINT AS travellers
    FROM networks GROUP BY ALL HAVING travellers > 1
)
SELECT customer_id,
    (SELECT count(DISTINCT transaction_date) FROM legs WHERE legs.customer_id = shared.customer_id) AS flight_days,
    count(*) AS shared_days, max(travellers) AS most_travellers, max(transaction_date) AS last_shared_date
FROM shared
GROUP BY customer_id
