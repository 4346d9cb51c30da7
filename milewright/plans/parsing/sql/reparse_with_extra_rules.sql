-- uses: parsed_logs
WITH tried AS (
    SELECT *,
        regexp_extract_all(record, 'Card Holder[\s\pZ]*[=:][\s\pZ]*(\p{Nd}+)', 1)[1] AS holder,
        regexp_extract_all(record, 'from[\s\pZ]+([A-Z]{3})[\s\pZ]+to[\s\pZ]+[A-Z]{3}', 1)[1] AS origin,
        regexp_extract_all(record, 'from[\s\pZ]+[A-Z]{3}[\s\pZ]+to[\s\pZ]+([A-Z]{3})', 1)[1] AS destination,
        regexp_extract_all(record, 'Receipt[=:][\s\pZ]*(TXN-\p{Nd}+-[A-Z]+)', 1)[1] AS receipt,
        concat_ws(',',
            if(customer_id IS NULL AND holder IS NOT NULL, 'customer_id', NULL),
            if(departure IS NULL AND origin IS NOT NULL, 'departure', NULL),
            if(arrival IS NULL AND destination IS NOT NULL, 'arrival', NULL),
            if(transaction_ref IS NULL AND receipt IS NOT NULL, 'transaction_ref', NULL)
        ) AS gained
    FROM parsed_logs
)
SELECT file_id, record_no, coalesce(customer_id, holder) AS customer_id, coalesce(departure, origin) AS departure,
    coalesce(arrival, destination) AS arrival, coalesce(transaction_ref, receipt) AS transaction_ref, gained
FROM tried
WHERE gained <> ''
