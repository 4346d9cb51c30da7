SELECT message_id,
    if(json_exists(doc, '$.customer_id'), doc->>'$.customer_id', 'n/a') AS customer_id,
    if(json_exists(doc, '$.flight_details.flight_no'), doc->>'$.flight_details.flight_no', 'n/a') AS flight_no,
    if(json_exists(doc, '$.promo_details.code_used'), doc->>'$.promo_details.code_used', 'n/a') AS promo_code,
    if(json_exists(doc, '$.device.app.build'), doc->>'$.device.app.build', 'n/a') AS app_build,
    if(json_exists(doc, '$.vouchers."0".kind'), doc->>'$.vouchers."0".kind', 'n/a') AS voucher_kind
FROM (SELECT message_id, TRY_CAST(payload AS JSON) AS doc FROM json_messages)
