-- The bits that are set in each stored profile's filter.
SELECT user_id, filter_bit
FROM (SELECT user_id, hex(bloom_filter) AS digits, unnest(range(2048))::INT AS filter_bit FROM user_profiles)
WHERE (('0x' || substr(digits, filter_bit // 8 * 2 + 1, 2))::INT >> (filter_bit % 8)) & 1 = 1
