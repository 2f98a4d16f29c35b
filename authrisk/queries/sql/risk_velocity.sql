-- The rise in base score per second since the session's previous action.
-- Uses: accepted_events
SELECT seq, session_id, base_score, previous_score, timestamp_unix - previous_time AS elapsed_seconds,
    if(previous_time <> 0 AND elapsed_seconds > 0,
       greatest((base_score - previous_score) / elapsed_seconds::FLOAT, 0), 0)::FLOAT AS velocity
FROM (
    SELECT *, lag(base_score) OVER arrivals AS previous_score, lag(timestamp_unix) OVER arrivals AS previous_time
    FROM accepted_events
    WHERE has_ids
    WINDOW arrivals AS (PARTITION BY session_id ORDER BY seq)
)
