-- The mean and the summed squared deviations of each user's session volumes.
-- Uses: session_volumes
SELECT user_id, count(*) AS session_count, avg(volume) AS bytes_per_session_mean,
    (count(*) * sum(volume * volume) - sum(volume) * sum(volume)) / count(*) AS bytes_per_session_variance,
    max(last_time) AS last_seen_unix
FROM session_volumes
GROUP BY ALL
