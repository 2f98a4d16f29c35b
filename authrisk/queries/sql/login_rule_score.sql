-- The four factors and their weighted sum, in 32-bit floats.
-- Uses: accepted_logins, novelty_flags
SELECT seq,
    CASE WHEN utc_hour BETWEEN 9 AND 18 THEN 0 WHEN utc_hour BETWEEN 19 AND 22 THEN 0.3
         WHEN utc_hour BETWEEN 6 AND 8 THEN 0.5 ELSE 1 END::FLOAT AS time_risk,
    CASE WHEN failed_attempts = 0 THEN 0 WHEN failed_attempts <= 2 THEN 0.3
         WHEN failed_attempts <= 4 THEN 0.7 ELSE 1 END::FLOAT AS attempt_risk,
    if(known_device, 0, 1)::FLOAT AS device_risk,
    if(known_location, 0, 0.5)::FLOAT AS location_risk,
    0.25::FLOAT * time_risk + 0.3::FLOAT * attempt_risk + 0.25::FLOAT * device_risk + 0.2::FLOAT * location_risk
        AS rule_score
FROM accepted_logins JOIN novelty_flags USING (seq)
