-- A bucket of 3 tokens per user that gains a tenth of one each second, starting from the stored buckets.
-- Uses: accepted_events
WITH RECURSIVE requests AS MATERIALIZED (
    SELECT seq, user_id, row_number() OVER arrivals AS nth, coalesce(tokens, 3) AS opening,
        (timestamp_unix - coalesce(lag(timestamp_unix) OVER arrivals, last_refill, 0))::FLOAT * 0.1::FLOAT AS refill
    FROM accepted_events LEFT JOIN token_buckets ON key = user_id
    WHERE user_id IS NOT NULL
    WINDOW arrivals AS (PARTITION BY user_id ORDER BY seq)
),
offered(seq, user_id, nth, tokens) AS (
    SELECT seq, user_id, nth, least(opening + refill, 3) FROM requests WHERE nth = 1
    UNION ALL
    SELECT r.seq, r.user_id, r.nth, least(if(tokens >= 1, tokens - 1, tokens) + refill, 3)
    FROM offered o JOIN requests r ON r.user_id = o.user_id AND r.nth = o.nth + 1
)
SELECT seq, user_id, tokens >= 1 AS allowed, if(tokens >= 1, tokens - 1, tokens) AS tokens_after FROM offered
