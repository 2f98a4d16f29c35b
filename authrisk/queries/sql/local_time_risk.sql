-- The time factor and the rule score by the wall clock in New York.
-- Uses: accepted_logins, login_rule_score
SELECT seq, hour(to_timestamp(timestamp_unix) AT TIME ZONE 'America/New_York')::INT AS local_hour,
    CASE WHEN local_hour BETWEEN 9 AND 18 THEN 0 WHEN local_hour BETWEEN 19 AND 22 THEN 0.3
         WHEN local_hour BETWEEN 6 AND 8 THEN 0.5 ELSE 1 END::FLOAT AS time_risk,
    0.25::FLOAT * time_risk + 0.3::FLOAT * attempt_risk + 0.25::FLOAT * device_risk + 0.2::FLOAT * location_risk
        AS rule_score
FROM accepted_logins JOIN (SELECT * EXCLUDE (time_risk, rule_score) FROM login_rule_score) USING (seq)
