-- Without a model the rule score keeps its weight of 0.6.
-- Uses: accepted_logins, login_rule_score
SELECT seq, user_id,
    CASE WHEN score < 0.3::FLOAT THEN 'ALLOW' WHEN score < 0.5::FLOAT THEN 'MFA_REQUIRED' ELSE 'BLOCK' END AS decision,
    if(score < 0.3::FLOAT, 'LOW', 'MEDIUM') AS risk_level,
    score, 0::BIGINT AS reason_code, 0::FLOAT AS ml_score, rule_score
FROM (SELECT *, 0.6::FLOAT * rule_score AS score FROM login_rule_score) JOIN accepted_logins USING (seq)
