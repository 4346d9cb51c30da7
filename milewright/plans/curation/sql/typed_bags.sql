-- The rows of `transactions` with the typed values of their bag.
WITH read AS (
    SELECT *, TRY_CAST(additional_data AS JSON) AS bag,
        regexp_extract(bag->>'$.fare_paid', '^([A-Z]{3}) (\d{1,12}(?:\.\d{1,2})?)$', ['currency', 'amount']) AS fare,
        regexp_extract(bag->>'$.feedback_rating', '^(\d{1,3})/(\d{1,3})$', ['given', 'possible']) AS stars
    FROM transactions
)
SELECT * EXCLUDE (bag, fare, stars),
    lower(bag->>'$.tier_status') AS tier,
    coalesce(bag->>'$.additional_info.class', bag->>'$.booking_class') AS cabin,
    CASE WHEN json_type(bag, '$.additional_info.lounge_access') = 'BOOLEAN'
            THEN (bag->>'$.additional_info.lounge_access') = 'true'
        WHEN (bag->>'$.lounge_access') = 'Yes' THEN true END AS lounge_access,
    CASE WHEN json_type(bag, '$.promo_details.bonus_points') LIKE '%BIGINT'
        THEN TRY_CAST(bag->>'$.promo_details.bonus_points' AS INT) END AS bonus_points,
    coalesce(bonus_points, TRY_CAST(regexp_extract(bag->>'$.additional_miles', '^\s*[-+]?\d+\s*$') AS INT))
        AS extra_points,
    nullif(upper(trim(bag->>'$.promo_details.code_used', ' ')), '') AS promo_code,
    TRY_CAST(regexp_extract(bag->>'$.additional_info.baggage_allowance', '^(\d{1,4}) ?kg$', 1) AS INT) AS baggage_kg,
    nullif(fare.currency, '') AS fare_currency,
    TRY_CAST(fare.amount AS DECIMAL(14, 2)) AS fare_amount,
    CASE WHEN TRY_CAST(stars.given AS INT) <= TRY_CAST(stars.possible AS INT)
        THEN 5 * TRY_CAST(stars.given AS INT) / nullif(TRY_CAST(stars.possible AS INT), 0) END AS rating
FROM read
