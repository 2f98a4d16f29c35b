-- Sessions strictly more than three standard deviations above at least five earlier ones, compared in whole numbers.
-- Uses: session_volumes
SELECT user_id, session_id, volume::BIGINT AS total_bytes, n AS history_count, total / n AS history_mean,
    (n * volume - total) / sqrt(n * squares - total * total) AS z_score
FROM (
    SELECT *, count(*) OVER earlier AS n, sum(volume) OVER earlier AS total,
        sum(volume * volume) OVER earlier AS squares
    FROM session_volumes
    WINDOW earlier AS (PARTITION BY user_id ORDER BY first_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
WHERE n >= 5 AND n * squares > total * total AND n * volume > total
    AND (n * volume - total) * (n * volume - total) > 9 * (n * squares - total * total)
