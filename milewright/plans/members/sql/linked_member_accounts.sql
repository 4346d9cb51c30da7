WITH RECURSIVE credits AS (
    SELECT DISTINCT customer_id, transaction_ref FROM processed_txns WHERE customer_id <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS one, b.customer_id AS other
    FROM credits AS a JOIN credits AS b USING (transaction_ref)
), reach(customer_id, reached) AS (
    SELECT customer_id, customer_id FROM credits
    UNION
    SELECT customer_id, other FROM reach JOIN links ON reached = one
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY customer_id
