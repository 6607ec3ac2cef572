-- The chance of each condition over the next six observations.
-- needs: timeline, transitions
WITH RECURSIVE chances AS (
    SELECT authority, 0 AS step, weather, 1::DOUBLE AS chance FROM timeline WHERE next_at IS NULL
    UNION ALL
    SELECT
        chances.authority, step + 1, coalesce(to_weather, weather),
        sum(chance * coalesce(probability, 1))
    FROM chances
    LEFT JOIN transitions ON transitions.authority = chances.authority AND from_weather = weather
    WHERE step < 6
    GROUP BY ALL
)
SELECT authority, step, weather, chance AS probability FROM chances WHERE step > 0
