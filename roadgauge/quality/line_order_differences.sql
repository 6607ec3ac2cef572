-- What line order does to each authority's counted hours.
-- needs: counted_hours, matches, line_order_matches
SELECT
    authority, count(*) AS hours,
    count(*) FILTER (spans = 1 AND line_weather = weather) AS agreed,
    count(*) FILTER (spans = 1 AND line_weather IS DISTINCT FROM weather) AS changed,
    count(*) FILTER (spans > 1) AS multiplied,
    count(*) FILTER (spans IS NULL AND weather IS NOT NULL) AS lost,
    count(*) FILTER (spans IS NULL AND weather IS NULL) AS unmatched
FROM counted_hours
LEFT JOIN matches USING (authority, count_time)
LEFT JOIN (
    SELECT authority, count_time, count(*) AS spans, any_value(weather) AS line_weather
    FROM line_order_matches
    GROUP BY ALL
) USING (authority, count_time)
GROUP BY ALL
