-- The silences of 96 hours or more.
-- needs: timeline
SELECT
    authority, observed_at AS silent_from, next_at AS silent_until,
    date_diff('minute', observed_at, next_at) AS minutes
FROM timeline
WHERE next_at >= observed_at + INTERVAL 96 HOURS
