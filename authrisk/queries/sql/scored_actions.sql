-- The actions that have both ids, with their score, level and decision.
-- Uses: accepted_events, score_session_events
SELECT * FROM accepted_events JOIN score_session_events USING (seq, session_id, user_id)
