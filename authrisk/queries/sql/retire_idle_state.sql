-- When each profile and session was last active, and whether that is over three weeks or one week ago.
-- Uses: accepted_logins, accepted_events, resume_recent_events
WITH restore_fields AS (
    -- The user and the time last seen are little-endian 64-bit numbers at bytes 0 and 56 of a record.
    SELECT seq, [
        list_sum([('0x' || substr(hex(profile_bytes), 2 * (start + nth) + 1, 2))::INT * (1::HUGEINT << (8 * nth))
            FOR nth IN range(8)])
        FOR start IN [0, 56]
    ] AS unsigned
    FROM profile_restores
    WHERE octet_length(profile_bytes) >= 320
), restored AS (
    SELECT signed[1] AS user_id, arg_max(signed[2], seq) AS last_seen_unix
    FROM (SELECT seq, [(number - (number >> 63 << 64))::BIGINT FOR number IN unsigned] AS signed FROM restore_fields)
    GROUP BY ALL
), times AS (
    SELECT 'profile' AS store, user_id AS state_id, last_seen_unix AS seen, true AS is_held FROM restored
    UNION ALL SELECT 'profile', user_id, last_seen_unix, true FROM user_profiles ANTI JOIN restored USING (user_id)
    UNION ALL SELECT 'profile', user_id, timestamp_unix, true FROM accepted_logins WHERE user_id IS NOT NULL
    UNION ALL SELECT 'profile', user_id, timestamp_unix, true FROM accepted_events WHERE has_ids
    UNION ALL SELECT 'profile', user_id, timestamp_unix, false FROM stored_actions
    UNION ALL SELECT 'session', session_id, last_event_time, true FROM session_states
    UNION ALL SELECT 'session', session_id, timestamp_unix, true FROM accepted_events WHERE has_ids
    UNION ALL SELECT 'session', session_id, timestamp_unix, true FROM stored_actions
)
SELECT store, state_id, max(seen) AS last_active,
    max(seen) < 1743379200 - if(store = 'profile', 21, 7) * 86400 AS retired,
    if(store = 'session', (SELECT count(*) FROM resume_recent_events WHERE session_id = state_id), NULL)::INT
        AS action_count
FROM times
GROUP BY store, state_id
HAVING bool_or(is_held)
