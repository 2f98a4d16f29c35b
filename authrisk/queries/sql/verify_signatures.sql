-- HMAC-SHA256 with the key padded by 0x36 and by 0x5C.
WITH blocks AS (
    SELECT key_id,
        unhex(rpad(if(octet_length(key_bytes) > 64, sha256(key_bytes), hex(key_bytes)), 128, '0'))::BIT AS block
    FROM signing_keys
)
SELECT DISTINCT seq, key_id,
    CASE
        WHEN block IS NULL THEN 'unknown_key'
        WHEN payload IS NULL OR signature IS NULL THEN 'incomplete'
        WHEN signature = unhex(sha256(xor(block, unhex(repeat('5C', 64))::BIT)::BLOB
            || unhex(sha256(xor(block, unhex(repeat('36', 64))::BIT)::BLOB || payload)))) THEN 'valid'
        ELSE 'mismatch'
    END AS status
FROM signed_records LEFT JOIN blocks USING (key_id)
