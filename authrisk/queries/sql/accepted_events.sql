-- The session actions that are fit to score, with their base score.
-- Uses: ingest_session_events
SELECT *, session_id IS NOT NULL AND user_id IS NOT NULL AS has_ids,
    CASE event_type
        WHEN 'API_CALL' THEN 0 WHEN 'FILE_DOWNLOAD' THEN 0.2 WHEN 'PASSWORD_CHANGE' THEN 0.3
        WHEN 'ADMIN_ACTION' THEN 0.4 WHEN 'DATA_EXPORT' THEN 0.5 WHEN 'FAILED_AUTH' THEN 0.6 ELSE 0.1
    END::FLOAT AS base_score
FROM ingest_session_events
WHERE status = 'accepted'
