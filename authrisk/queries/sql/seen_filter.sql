-- Each user's filter, byte by byte.
-- Uses: login_bits
WITH bits AS (SELECT DISTINCT user_id, filter_bit FROM login_bits WHERE user_id IS NOT NULL),
bytes AS (
    SELECT user_id, place, sum(weight)::BIGINT AS content
    FROM (
        SELECT user_id, filter_bit // 8 AS place, 1 << (filter_bit % 8) AS weight FROM bits
        UNION ALL
        SELECT user_id, unnest(range(256)), 0 FROM (SELECT DISTINCT user_id FROM bits)
    )
    GROUP BY ALL
)
SELECT user_id, string_agg(printf('%02x', content), '' ORDER BY place) AS bloom_hex,
    sum(bit_count(content))::INT AS bits_set
FROM bytes
GROUP BY ALL
