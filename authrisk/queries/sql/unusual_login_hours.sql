-- Logins strictly beyond three standard deviations of at least ten earlier hours, compared in whole numbers.
-- Uses: accepted_logins
SELECT seq, user_id, utc_hour::INT AS login_hour, n AS history_count, total / n AS history_mean,
    (n * utc_hour - total) / sqrt(n * squares - total * total) AS z_score
FROM (
    SELECT *, count(*) OVER earlier AS n, sum(utc_hour) OVER earlier AS total,
        sum(utc_hour * utc_hour) OVER earlier AS squares
    FROM accepted_logins
    WHERE user_id IS NOT NULL
    WINDOW earlier AS (PARTITION BY user_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE n >= 10 AND n * squares > total * total
    AND (n * utc_hour - total) * (n * utc_hour - total) > 9 * (n * squares - total * total)
