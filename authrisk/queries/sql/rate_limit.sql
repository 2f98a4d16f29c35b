-- A bucket of 3 tokens per user that gains one every 8 seconds, stepped through each user's actions in turn.
-- Uses: accepted_events
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT seq, user_id, row_number() OVER arrivals AS nth,
        (timestamp_unix - lag(timestamp_unix, 1, 0) OVER arrivals)::FLOAT * 0.125::FLOAT AS refill
    FROM accepted_events
    WHERE user_id IS NOT NULL
    WINDOW arrivals AS (PARTITION BY user_id ORDER BY seq)
),
offered(seq, user_id, nth, tokens) AS (
    SELECT seq, user_id, nth, 3::FLOAT FROM requests WHERE nth = 1
    UNION ALL
    SELECT r.seq, r.user_id, r.nth, least(if(tokens >= 1, tokens - 1, tokens) + refill, 3)
    FROM offered o JOIN requests r ON r.user_id = o.user_id AND r.nth = o.nth + 1
)
SELECT seq, user_id, tokens >= 1 AS allowed, if(tokens >= 1, tokens - 1, tokens) AS tokens_after FROM offered
