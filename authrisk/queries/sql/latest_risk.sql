-- Each user's last arrived action.
-- Uses: scored_actions
SELECT user_id, seq AS last_seq, session_id, timestamp_unix AS last_event_time, score AS current_risk_score, risk_level
FROM scored_actions
QUALIFY seq = max(seq) OVER (PARTITION BY user_id)
