-- The latest or else the stored risk, times 0.9 for every later tick.
-- Uses: latest_risk
SELECT user_id, start_score, ticks, start_score::DOUBLE * 0.9::DOUBLE ** ticks AS decayed_score
FROM (
    SELECT user_id, coalesce(l.current_risk_score, p.current_risk_score) AS start_score,
        (SELECT count(DISTINCT seq) FROM decay_ticks WHERE last_seq IS NULL OR seq > last_seq) AS ticks
    FROM latest_risk l FULL JOIN user_profiles p USING (user_id)
)
