-- How the records of every stored or named key fared.
-- Uses: verify_signatures
SELECT key_id, key_bytes IS NOT NULL AS key_usable, count(seq) AS record_count,
    count(*) FILTER (status = 'valid') AS valid_count, count(*) FILTER (status = 'mismatch') AS mismatch_count,
    valid_count - count(DISTINCT payload) FILTER (status = 'valid') AS replay_count,
    max(seq) FILTER (status = 'valid') AS last_valid_seq
FROM verify_signatures
JOIN (SELECT DISTINCT seq, payload FROM signed_records) USING (seq)
FULL JOIN signing_keys USING (key_id)
WHERE key_id IS NOT NULL
GROUP BY key_id, key_bytes
