-- Sensitive actions within fifteen minutes after a login from a new device.
-- Uses: actions_after_new_devices
SELECT login_seq, seq AS event_seq, user_id, event_type, gap_seconds
FROM actions_after_new_devices
WHERE gap_seconds <= 900 AND event_type IN ('PASSWORD_CHANGE', 'ADMIN_ACTION', 'DATA_EXPORT')
