-- The runs of unchanged weather.
-- needs: timeline
SELECT
    authority, min(observed_at) AS first_seen, max(observed_at) AS last_seen, weather,
    count(*) AS entries
FROM (
    SELECT
        *,
        sum(if(weather = previous_weather AND observed_at < previous_at + INTERVAL 96 HOURS, 0, 1))
            OVER (PARTITION BY authority ORDER BY observed_at) AS spell
    FROM timeline
)
GROUP BY authority, weather, spell
