-- A hash passes if its first and third bits are set, and independently its second.
-- Uses: login_bits, stored_bits
WITH bits AS (
    SELECT user_id, filter_bit, bool_and(is_new) AS is_new
    FROM (SELECT user_id, filter_bit, true AS is_new FROM login_bits UNION ALL SELECT *, false FROM stored_bits)
    WHERE user_id IS NOT NULL
    GROUP BY ALL
)
SELECT u.user_id, count(a.filter_bit)::INT AS bits_set, (count(*) FILTER (a.is_new))::INT AS bits_added,
    -2048 / 3 * ln(nullif(1 - count(a.filter_bit) / 2048, 0)) AS estimated_entries,
    count(c.filter_bit) * count(a.filter_bit) / 4194304 AS accept_rate
FROM (SELECT user_id FROM bits UNION SELECT user_id FROM user_profiles) u
LEFT JOIN bits a ON a.user_id = u.user_id
LEFT JOIN bits c ON c.user_id = u.user_id AND c.filter_bit = a.filter_bit * 2654435761 % 2048
GROUP BY u.user_id
