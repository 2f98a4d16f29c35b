-- Sessions cut where an action lies more than half an hour beyond all earlier ones.
-- Uses: scored_actions
WITH marked AS (
    SELECT *, coalesce(timestamp_unix - max(timestamp_unix) OVER earlier > 1800, true) AS opens
    FROM scored_actions
    WINDOW earlier AS (PARTITION BY session_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT session_id, min(seq) AS first_seq, count(*) AS event_count, min(timestamp_unix) AS start_time,
    max(timestamp_unix) AS end_time, max(if(opens, base_score, score)) AS peak_score
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY session_id ORDER BY seq) AS spell FROM marked)
GROUP BY session_id, spell
