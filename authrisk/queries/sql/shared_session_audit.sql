-- Sessions with several users, and their handovers.
-- Uses: accepted_events, risk_velocity
SELECT session_id, count(DISTINCT user_id) AS user_count, count(*) AS event_count,
    arg_min(user_id, seq) AS first_user_id,
    count(*) FILTER (handover) AS handovers, min(seq) FILTER (handover) AS first_handover_seq,
    count(*) FILTER (handover AND velocity > 0) AS raised_scores
FROM (
    SELECT *, user_id <> lag(user_id) OVER (PARTITION BY session_id ORDER BY seq) AS handover
    FROM accepted_events JOIN risk_velocity USING (seq, session_id)
)
GROUP BY ALL
HAVING user_count >= 2
