-- Each delivered row of the five logs, and whether the common frontier released it, still holds it or had passed it.
WITH logged AS (
    SELECT 'logins' AS log_name, seq FROM logins
    UNION SELECT 'session_events', seq FROM session_events
    UNION SELECT 'profile_restores', seq FROM profile_restores
    UNION SELECT 'model_loads', seq FROM model_loads
    UNION SELECT 'decay_ticks', seq FROM decay_ticks
), batch_ends AS (
    SELECT log_name, batch_no, max(seq) AS seq
    FROM log_deliveries
    WHERE log_name IN ('logins', 'session_events', 'profile_restores', 'model_loads', 'decay_ticks')
    GROUP BY ALL
), frontiers AS (
    SELECT batch_no, min(mark) AS frontier
    FROM (
        SELECT batches.batch_no, log_name, max(seq) AS mark
        FROM (SELECT DISTINCT batch_no FROM batch_ends) AS batches
        JOIN batch_ends ON batch_ends.batch_no <= batches.batch_no
        GROUP BY ALL
    )
    GROUP BY ALL
    HAVING count(*) = 5
), placed AS (
    SELECT *, CASE WHEN reached < landed_batch THEN 'out_of_order' WHEN reached IS NULL THEN 'held' ELSE 'released' END
        AS status
    FROM (
        SELECT log_name, seq, min(batch_no) AS landed_batch,
            (SELECT min(batch_no) FROM frontiers WHERE frontier >= seq) AS reached
        FROM log_deliveries JOIN logged USING (log_name, seq)
        GROUP BY log_name, seq
    )
)
SELECT log_name, seq, landed_batch, status, if(status = 'released', reached, NULL) AS released_batch,
    if(status = 'released', row_number() OVER (PARTITION BY status ORDER BY seq, log_name), NULL) AS call_no
FROM placed
