-- Each user's login count, mean hour and summed squared deviations.
-- Uses: accepted_logins
SELECT user_id, count(*) AS login_count, avg(utc_hour) AS login_hour_mean,
    var_pop(utc_hour) * count(*) AS login_hour_variance
FROM accepted_logins
WHERE user_id IS NOT NULL
GROUP BY ALL
