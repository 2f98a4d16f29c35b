-- The exports that follow the first password change after a login from a new device.
-- Uses: actions_after_new_devices
SELECT login_seq, user_id, change_seq, count(*) AS export_count,
    coalesce(sum(bytes_transferred), 0)::BIGINT AS export_bytes
FROM (
    SELECT *, first_value(if(event_type = 'PASSWORD_CHANGE', seq, NULL) IGNORE NULLS)
        OVER (PARTITION BY login_seq ORDER BY timestamp_unix, seq) AS change_seq
    FROM actions_after_new_devices
)
WHERE event_type = 'DATA_EXPORT' AND change_seq IS NOT NULL
GROUP BY ALL
