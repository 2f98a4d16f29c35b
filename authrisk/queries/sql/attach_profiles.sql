-- Each action with its user's stored profile, or zeros.
-- Uses: accepted_events
SELECT seq, user_id, login_count IS NOT NULL AS has_profile,
    coalesce(login_count, 0) AS login_count,
    coalesce(login_hour_mean, 0) AS login_hour_mean,
    coalesce(login_hour_variance, 0) AS login_hour_variance,
    coalesce(bytes_per_session_mean, 0) AS bytes_per_session_mean,
    coalesce(bytes_per_session_variance, 0) AS bytes_per_session_variance,
    coalesce(current_risk_score, 0) AS current_risk_score,
    coalesce(last_seen_unix, 0) AS last_seen_unix
FROM accepted_events LEFT JOIN user_profiles USING (user_id)
