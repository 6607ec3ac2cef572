-- The counts with weather within several limits.
-- needs: valid_counts, nearest_entries
SELECT
    authority, year, count(*) AS counts,
    count(*) FILTER (minutes < 1 * 60) AS under_1h,
    count(*) FILTER (minutes < 6 * 60) AS under_6h,
    count(*) FILTER (minutes < 24 * 60) AS under_24h,
    count(*) FILTER (minutes < 48 * 60) AS under_48h,
    count(*) FILTER (minutes < 120 * 60) AS under_120h,
    max(minutes) AS max_minutes
FROM (
    SELECT authority, year, abs(date_diff('minute', count_time, observed_at)) AS minutes
    FROM valid_counts LEFT JOIN nearest_entries USING (authority, count_time)
)
GROUP BY ALL
