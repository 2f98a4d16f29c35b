-- Base score plus 0.3 times velocity; an action that lacks an id scores 1.
-- Uses: accepted_events, risk_velocity
SELECT seq, session_id, user_id,
    CASE WHEN score < 0.3::FLOAT THEN 'ALLOW' WHEN score < 0.5::FLOAT THEN 'MFA_REQUIRED' ELSE 'BLOCK' END AS decision,
    CASE WHEN score < 0.3::FLOAT THEN 'LOW' WHEN score < 0.6::FLOAT THEN 'MEDIUM'
         WHEN score < 0.8::FLOAT THEN 'HIGH' ELSE 'CRITICAL' END AS risk_level,
    score, 0::BIGINT AS reason_code, 0::FLOAT AS ml_score, if(has_ids, base_score, 0) AS rule_score
FROM (
    SELECT e.*, coalesce(v.base_score + 0.3::FLOAT * velocity, 1) AS score
    FROM accepted_events e LEFT JOIN risk_velocity v USING (seq)
)
