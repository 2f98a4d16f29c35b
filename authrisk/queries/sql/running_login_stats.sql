-- The stored statistics pooled with those of the logins so far.
-- Uses: accepted_logins
SELECT seq, user_id, n0 + n AS login_count, (n0 * mean0 + n * average) / (n0 + n) AS login_hour_mean,
    spread0 + spread + (average - mean0) ** 2 * n0 * n / (n0 + n) AS login_hour_variance
FROM (
    SELECT seq, user_id, coalesce(login_count, 0) AS n0, coalesce(login_hour_mean, 0) AS mean0,
        coalesce(login_hour_variance, 0) AS spread0, count(*) OVER so_far AS n, avg(utc_hour) OVER so_far AS average,
        var_pop(utc_hour) OVER so_far * count(*) OVER so_far AS spread
    FROM accepted_logins LEFT JOIN user_profiles USING (user_id)
    WHERE user_id IS NOT NULL
    WINDOW so_far AS (PARTITION BY user_id ORDER BY seq)
)
