-- Per user, the values that were flagged known at their first login.
-- Uses: accepted_logins, novelty_flags
SELECT user_id,
    count(*) FILTER (new_device) AS device_count, count(*) FILTER (new_device AND known_device) AS missed_devices,
    count(*) FILTER (new_place) AS location_count, count(*) FILTER (new_place AND known_location) AS missed_locations
FROM (
    SELECT *, seq = min(seq) OVER (PARTITION BY user_id, device_hash) AS new_device,
        seq = min(seq) OVER (PARTITION BY user_id, geo_hash) AS new_place
    FROM accepted_logins JOIN novelty_flags USING (seq, user_id)
)
GROUP BY ALL
