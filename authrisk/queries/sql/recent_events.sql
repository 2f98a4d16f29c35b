-- The last 16 arrivals of each session.
-- Uses: accepted_events
SELECT session_id, (row_number() OVER (PARTITION BY session_id ORDER BY seq DESC))::INT AS recency,
    seq, user_id, event_type, timestamp_unix, bytes_transferred, endpoint_hash
FROM accepted_events
WHERE has_ids
QUALIFY recency <= 16
