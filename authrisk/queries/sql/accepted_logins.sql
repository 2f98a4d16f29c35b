-- The logins that are fit to score, with their UTC hour.
-- Uses: ingest_logins
SELECT *, timestamp_unix % 86400 // 3600 AS utc_hour FROM ingest_logins WHERE status = 'accepted'
