-- One entry per authority and observed minute, with its neighbours.
-- needs: observations
SELECT
    *,
    lag(observed_at) OVER in_time AS previous_at,
    lag(weather) OVER in_time AS previous_weather,
    lag(is_rainy) OVER in_time AS was_rainy,
    lead(observed_at) OVER in_time AS next_at
FROM (
    SELECT authority, observed_at, min(weather) AS weather, arg_min(is_rainy, weather) AS is_rainy
    FROM observations
    GROUP BY ALL
)
WINDOW in_time AS (PARTITION BY authority ORDER BY observed_at)
