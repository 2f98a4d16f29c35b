-- The logins whose device or location has a bit that the stored filter lacks.
-- Uses: login_bits, stored_bits
SELECT seq, l.user_id, coalesce(l.user_id IN (SELECT user_id FROM user_profiles), false) AS has_profile,
    bool_and(s.filter_bit IS NOT NULL) FILTER (is_device) AS known_device,
    bool_and(s.filter_bit IS NOT NULL) FILTER (NOT is_device) AS known_location
FROM login_bits l LEFT JOIN stored_bits s ON l.user_id = s.user_id AND l.filter_bit = s.filter_bit
GROUP BY seq, l.user_id
HAVING NOT (known_device AND known_location)
