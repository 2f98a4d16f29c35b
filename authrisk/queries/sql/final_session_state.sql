-- Stored sessions with their new actions merged in.
-- Uses: accepted_events
SELECT session_id, least(coalesce(event_count, 0) + coalesce(actions, 0), 16)::INT AS event_count,
    coalesce(new_score, last_score) AS last_score, coalesce(new_time, last_event_time) AS last_event_time
FROM session_states FULL JOIN (
    SELECT session_id, count(*) AS actions,
        arg_max(base_score, seq) AS new_score, arg_max(timestamp_unix, seq) AS new_time
    FROM accepted_events
    WHERE has_ids
    GROUP BY ALL
) USING (session_id)
