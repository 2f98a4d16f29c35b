-- Every action within an hour after a login of its user from a new device.
-- Uses: accepted_logins, novelty_flags, accepted_events
SELECT l.seq AS login_seq, e.*, e.timestamp_unix - l.timestamp_unix AS gap_seconds
FROM accepted_logins l
JOIN novelty_flags f ON f.seq = l.seq AND NOT known_device
JOIN accepted_events e ON e.user_id = l.user_id
    AND e.timestamp_unix BETWEEN l.timestamp_unix AND l.timestamp_unix + 3600
