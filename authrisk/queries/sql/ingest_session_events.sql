-- Every session action once, with its type by name, its status and, if accepted, its UTC day.
SELECT * EXCLUDE (status),
    if(status = 'accepted', DATE '1970-01-01' + (timestamp_unix // 86400)::INT, NULL) AS event_day, status
FROM (
    SELECT DISTINCT seq, session_id, user_id,
        CASE
            WHEN event_code BETWEEN 0 AND 6 THEN
                ['LOGIN', 'API_CALL', 'FILE_DOWNLOAD', 'PASSWORD_CHANGE', 'ADMIN_ACTION', 'DATA_EXPORT', 'FAILED_AUTH']
                [event_code + 1]
            WHEN event_code IS NOT NULL THEN 'OTHER'
        END AS event_type,
        timestamp_unix, bytes_transferred, endpoint_hash,
        CASE
            WHEN event_code IS NULL OR timestamp_unix IS NULL THEN 'missing_field'
            WHEN least(timestamp_unix, bytes_transferred, endpoint_hash) < 0
                OR greatest(timestamp_unix, bytes_transferred, endpoint_hash) > 4294967295 THEN 'out_of_range'
            ELSE 'accepted'
        END AS status
    FROM session_events
)
