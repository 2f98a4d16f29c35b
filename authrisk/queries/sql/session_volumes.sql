-- What each user moved in each session.
-- Uses: accepted_events
SELECT user_id, session_id, min(seq) AS first_seq, max(timestamp_unix) AS last_time,
    coalesce(sum(bytes_transferred), 0) AS volume
FROM accepted_events
WHERE has_ids
GROUP BY ALL
