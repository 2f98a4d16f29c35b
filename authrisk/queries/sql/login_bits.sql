-- The six filter bits of every login.
-- Uses: accepted_logins
SELECT seq, user_id, is_device, unnest([h % 2048, h // 2048 % 2048, h * 2654435761 % 2048])::INT AS filter_bit
FROM (
    SELECT seq, user_id, unnest([true, false]) AS is_device,
        unnest([device_hash, geo_hash])::HUGEINT & 18446744073709551615 AS h
    FROM accepted_logins
)
