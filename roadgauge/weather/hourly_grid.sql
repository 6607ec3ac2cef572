-- The match of every full hour that has one.
-- needs: timeline, text_keys
SELECT authority, hour_start, weather, key AS weather_id, observed_at
FROM (
    SELECT *, date_trunc('hour', observed_at) + to_hours(range) AS hour_start
    FROM timeline, range(-48, 50)
)
JOIN text_keys ON text = weather
WHERE abs(epoch(hour_start) - epoch(observed_at)) < 48 * 3600
QUALIFY 1 = row_number() OVER (
    PARTITION BY authority, hour_start
    ORDER BY abs(epoch(hour_start) - epoch(observed_at)), observed_at DESC
)
