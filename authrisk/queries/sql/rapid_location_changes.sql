-- Consecutive logins by the clock from different locations within an hour.
-- Uses: accepted_logins
SELECT seq, user_id, geo_hash, lag(seq) OVER by_clock AS previous_seq, lag(geo_hash) OVER by_clock AS previous_geo_hash,
    timestamp_unix - lag(timestamp_unix) OVER by_clock AS gap_seconds,
    device_hash = lag(device_hash) OVER by_clock AS same_device
FROM accepted_logins
WHERE user_id IS NOT NULL AND timestamp_unix <> 0
WINDOW by_clock AS (PARTITION BY user_id ORDER BY timestamp_unix, seq)
QUALIFY geo_hash <> previous_geo_hash AND gap_seconds <= 3600
