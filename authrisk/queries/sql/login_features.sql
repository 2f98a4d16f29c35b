-- The six model features of each login that has a user.
-- Uses: accepted_logins
SELECT seq, user_id,
    (utc_hour / 23)::FLOAT AS f_hour,
    (failed_attempts / 10)::FLOAT AS f_failed,
    ((device_hash::HUGEINT & 18446744073709551615) % 1000 / 1000)::FLOAT AS f_device,
    (geo_hash % 1000 / 1000)::FLOAT AS f_geo,
    (ip_hash % 1000 / 1000)::FLOAT AS f_ip,
    (row_number() OVER (PARTITION BY user_id ORDER BY seq) / 100)::FLOAT AS f_count
FROM accepted_logins
WHERE user_id IS NOT NULL
