-- The counted hours whose condition the late observations change.
-- needs: facts, counted_hours, observations
WITH punctual_matches AS (
    SELECT authority, count_time, weather AS old_weather
    FROM counted_hours JOIN observations USING (authority)
    WHERE received_at <= observed_at + INTERVAL 7 DAYS
        AND observed_at > count_time - INTERVAL 48 HOURS
        AND observed_at < count_time + INTERVAL 48 HOURS
    QUALIFY 1 = row_number() OVER (
        PARTITION BY authority, count_time
        ORDER BY abs(epoch(observed_at) - epoch(count_time)), observed_at DESC, weather
    )
)
SELECT
    authority, count_time, if(old_weather IS NULL, 'insert', 'update') AS change, old_weather,
    weather AS new_weather, count(*) AS fact_rows
FROM facts LEFT JOIN punctual_matches USING (authority, count_time)
WHERE weather IS DISTINCT FROM old_weather
GROUP BY ALL
