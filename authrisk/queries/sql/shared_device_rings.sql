-- Users connected through devices that have 2 to 20 users.
-- Uses: accepted_logins
WITH RECURSIVE links AS (
    SELECT * FROM (SELECT DISTINCT user_id, device_hash FROM accepted_logins WHERE user_id IS NOT NULL)
    QUALIFY count(*) OVER (PARTITION BY device_hash) BETWEEN 2 AND 20
),
reach(user_id, other_id) AS (
    SELECT user_id, user_id FROM links
    UNION
    SELECT r.user_id, b.user_id FROM reach r JOIN links a ON a.user_id = r.other_id JOIN links b USING (device_hash)
),
members AS (SELECT user_id, min(other_id) AS ring_id, count(*) AS ring_size FROM reach GROUP BY ALL)
SELECT user_id, ring_id, ring_size, ring_devices
FROM members JOIN (
    SELECT ring_id, count(DISTINCT device_hash) AS ring_devices FROM members JOIN links USING (user_id) GROUP BY ALL
) USING (ring_id)
