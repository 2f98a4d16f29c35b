-- Runs of consecutive actions of a user at one risk level.
-- Uses: scored_actions
SELECT user_id, min(seq) AS from_seq, lead(min(seq)) OVER (PARTITION BY user_id ORDER BY min(seq)) AS to_seq,
    risk_level, count(*) AS event_count, max(score) AS peak_score
FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY seq)
        - row_number() OVER (PARTITION BY user_id, risk_level ORDER BY seq) AS run
    FROM scored_actions
)
GROUP BY user_id, risk_level, run
