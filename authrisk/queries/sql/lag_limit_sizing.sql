-- How many calls of each log a merge would quarantine if it waited for a lagging log only up to each power of two.
-- Uses: merged_calls
WITH batch_ends AS (
    SELECT batch_no, max(seq) AS last_seq
    FROM log_deliveries
    WHERE log_name IN ('logins', 'session_events', 'profile_restores', 'model_loads', 'decay_ticks')
    GROUP BY ALL
), overtaken AS (
    SELECT log_name, status = 'out_of_order' AS is_passed,
        if(is_passed, 0, coalesce((SELECT max(last_seq) FROM batch_ends WHERE batch_no < landed_batch) - seq, 0)) AS gap
    FROM merged_calls
)
SELECT log_name, most_lag, count(*) AS calls, count(*) FILTER (is_passed OR gap >= most_lag) AS out_of_order,
    count(*) FILTER (gap >= most_lag) AS given_up
FROM overtaken, (SELECT 1::BIGINT << power AS most_lag FROM range(63) AS powers(power))
GROUP BY log_name, most_lag
HAVING most_lag // 2 <= greatest(max(gap), 0)
