-- How far rows lag behind the newest time that their user or session had already sent.
-- Uses: accepted_logins, accepted_events
SELECT source, event_day, count(*) AS row_count,
    count(*) FILTER (behind > 0) AS late_rows, max(behind) AS max_lag_seconds
FROM (
    SELECT *, max(timestamp_unix) OVER (PARTITION BY source, sender ORDER BY seq) - timestamp_unix AS behind
    FROM (
        SELECT 'login' AS source, user_id AS sender, seq, timestamp_unix, event_day FROM accepted_logins
        UNION ALL
        SELECT 'session', session_id, seq, timestamp_unix, event_day FROM accepted_events WHERE has_ids
    )
    WHERE sender IS NOT NULL AND timestamp_unix <> 0
)
GROUP BY ALL
