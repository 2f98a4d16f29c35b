-- Failures with at least five of the same user in the minute up to them.
-- Uses: accepted_events
SELECT seq, user_id, timestamp_unix,
    count(*) OVER (PARTITION BY user_id ORDER BY timestamp_unix RANGE 59 PRECEDING) AS failures_in_minute
FROM accepted_events
WHERE event_type = 'FAILED_AUTH' AND user_id IS NOT NULL
QUALIFY failures_in_minute >= 5
