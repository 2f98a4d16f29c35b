-- Addresses and hours with at least five failing users and at least half the logins failing.
-- Uses: accepted_logins
SELECT ip_hash, timestamp_unix // 3600 * 3600 AS hour_start, count(*) AS login_count,
    count(*) FILTER (failed_attempts > 0) AS failing_logins,
    count(DISTINCT user_id) FILTER (failed_attempts > 0) AS failing_users,
    sum(failed_attempts)::BIGINT AS total_failures
FROM accepted_logins
GROUP BY ALL
HAVING failing_users >= 5 AND 2 * failing_logins >= login_count
