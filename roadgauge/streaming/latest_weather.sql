-- Each authority's last two entries.
-- needs: timeline
SELECT authority, observed_at, weather, previous_at, previous_weather
FROM timeline
WHERE next_at IS NULL
