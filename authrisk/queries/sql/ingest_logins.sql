-- Every login once, with its status and, if accepted, its UTC day.
SELECT * EXCLUDE (status),
    if(status = 'accepted', DATE '1970-01-01' + (timestamp_unix // 86400)::INT, NULL) AS event_day, status
FROM (
    SELECT DISTINCT *,
        CASE
            WHEN timestamp_unix IS NULL OR device_hash IS NULL OR ip_hash IS NULL OR geo_hash IS NULL
                OR failed_attempts IS NULL THEN 'missing_field'
            WHEN least(timestamp_unix, ip_hash, geo_hash, failed_attempts) < 0
                OR greatest(timestamp_unix, ip_hash, geo_hash) > 4294967295 OR failed_attempts > 255 THEN 'out_of_range'
            ELSE 'accepted'
        END AS status
    FROM logins
)
