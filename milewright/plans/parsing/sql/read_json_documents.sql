-- uses: file_objects AS objects, typed_objects
SELECT file_id, customer_id, flight_details, transaction_info, additional_info, promo_details, doc IS NULL AS unreadable
FROM typed_objects
