-- Session decisions per hour of the sender's clock.
-- Uses: accepted_events, score_session_events
SELECT timestamp_unix // 3600 * 3600 AS hour_start,
    count(*) FILTER (decision = 'ALLOW') AS allowed,
    count(*) FILTER (decision = 'MFA_REQUIRED') AS challenged,
    count(*) FILTER (decision = 'BLOCK') AS blocked,
    count(*) FILTER (NOT has_ids) AS failed_closed,
    avg(score) AS mean_score
FROM accepted_events JOIN score_session_events USING (seq)
GROUP BY ALL
