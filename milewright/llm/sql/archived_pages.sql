-- Each five hexadecimal digits of the SHA-1 are four in base 32.
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[(('0x' || substr(hex, n // 4 * 5 + 1, 5))::INT >> (15 - n % 4 * 5)) % 32 + 1]
        FOR n IN range(32)
    ], '') AS payload_digest,
    if(page_id = original_id, 'response', 'revisit') AS record_type,
    nullif(original_id, page_id) AS refers_to,
    NULL::VARCHAR AS fault
FROM (
    SELECT page_id, coalesce(html, '') AS payload, sha1(payload) AS hex,
        max(page_id) OVER (PARTITION BY payload) AS original_id
    FROM pages
)
