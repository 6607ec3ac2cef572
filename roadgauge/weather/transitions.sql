-- How often one condition follows another.
-- needs: timeline
SELECT
    authority, previous_weather AS from_weather, weather AS to_weather, count(*) AS transitions,
    avg(date_diff('minute', previous_at, observed_at)) AS mean_minutes,
    count(*) / sum(count(*)) OVER (PARTITION BY authority, previous_weather) AS probability
FROM timeline
WHERE observed_at < previous_at + INTERVAL 96 HOURS
GROUP BY authority, previous_weather, weather
