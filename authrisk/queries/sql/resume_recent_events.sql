-- The last 16 arrivals of each session, among its stored and its new actions.
-- Uses: accepted_events
WITH named_actions AS (
    SELECT *,
        CASE event_code
            WHEN 0 THEN 'LOGIN' WHEN 1 THEN 'API_CALL' WHEN 2 THEN 'FILE_DOWNLOAD' WHEN 3 THEN 'PASSWORD_CHANGE'
            WHEN 4 THEN 'ADMIN_ACTION' WHEN 5 THEN 'DATA_EXPORT' WHEN 6 THEN 'FAILED_AUTH' ELSE 'OTHER'
        END AS event_type
    FROM stored_actions
)
SELECT session_id, (row_number() OVER (PARTITION BY session_id ORDER BY seq DESC))::INT AS recency,
    seq, user_id, event_type, timestamp_unix, bytes_transferred, endpoint_hash
FROM (FROM named_actions UNION ALL BY NAME FROM accepted_events WHERE has_ids)
QUALIFY recency <= 16
