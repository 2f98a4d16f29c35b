-- Each session's extent, volume and worst outcome.
-- Uses: scored_actions
SELECT session_id, arg_min(user_id, seq) AS user_id, count(*) AS event_count,
    min(timestamp_unix) AS start_time, max(timestamp_unix) AS end_time,
    coalesce(sum(bytes_transferred), 0)::BIGINT AS total_bytes,
    max(score) AS peak_score, arg_max(decision, score) AS worst_decision,
    first_block_seq, count(*) FILTER (seq > first_block_seq) AS events_after_block
FROM (
    SELECT *, min(if(decision = 'BLOCK', seq, NULL)) OVER (PARTITION BY session_id) AS first_block_seq
    FROM scored_actions
)
GROUP BY session_id, first_block_seq
