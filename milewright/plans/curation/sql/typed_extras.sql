-- uses: stored_transactions AS transactions, typed_bags
SELECT transaction_ref, customer_id, source_type, tier, cabin, lounge_access, extra_points, promo_code, baggage_kg,
    fare_currency, fare_amount, rating
FROM typed_bags
