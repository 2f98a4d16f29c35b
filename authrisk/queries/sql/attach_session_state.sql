-- Each action with its stored session, or zeros.
-- Uses: accepted_events
SELECT seq, session_id, event_count IS NOT NULL AS has_state, coalesce(event_count, 0) AS event_count,
    coalesce(last_score, 0) AS last_score, coalesce(last_event_time, 0) AS last_event_time
FROM accepted_events LEFT JOIN session_states USING (session_id)
