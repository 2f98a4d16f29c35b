-- A stored session that has had events stands in for the action before the session's first.
-- Uses: accepted_events
WITH compared AS (
    SELECT e.*, coalesce(lag(base_score) OVER arrivals, last_score) AS previous_score,
        coalesce(lag(timestamp_unix) OVER arrivals, last_event_time) AS previous_time
    FROM accepted_events e LEFT JOIN session_states s ON e.session_id = s.session_id AND event_count > 0
    WINDOW arrivals AS (PARTITION BY e.session_id, has_ids ORDER BY seq)
),
scored AS (
    SELECT *, (base_score - previous_score) / (timestamp_unix - previous_time)::FLOAT AS rise,
        if(previous_time <> 0 AND timestamp_unix > previous_time, least(greatest(rise, 0), 1), 0) AS velocity,
        if(has_ids, base_score + 0.3::FLOAT * velocity, 1) AS score
    FROM compared
)
SELECT seq, session_id, user_id,
    CASE WHEN score < 0.3::FLOAT THEN 'ALLOW' WHEN score < 0.5::FLOAT THEN 'MFA_REQUIRED' ELSE 'BLOCK' END AS decision,
    CASE WHEN score < 0.3::FLOAT THEN 'LOW' WHEN score < 0.6::FLOAT THEN 'MEDIUM'
         WHEN score < 0.8::FLOAT THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level,
    score, 0::BIGINT AS reason_code, 0::FLOAT AS ml_score, if(has_ids, base_score, 0) AS rule_score
FROM scored
