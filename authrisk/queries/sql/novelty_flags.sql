-- A value is known if earlier logins of the user have set all three of its bits.
-- Uses: login_bits
SELECT seq, user_id,
    bool_and(was_set) FILTER (is_device) AS known_device, bool_and(was_set) FILTER (NOT is_device) AS known_location
FROM (
    SELECT *, user_id IS NOT NULL AND min(seq) OVER (PARTITION BY user_id, filter_bit) < seq AS was_set
    FROM login_bits
)
GROUP BY ALL
