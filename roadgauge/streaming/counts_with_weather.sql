-- Each counted site and hour with that hour's observations.
-- needs: valid_counts, observations
SELECT
    count_point_id, counted.authority, count_time, count(line_no) AS observations,
    count(*) FILTER (is_rainy) AS rainy,
    first(weather ORDER BY observed_at DESC, weather) AS last_weather
FROM (SELECT DISTINCT count_point_id, authority, count_time FROM valid_counts) AS counted
LEFT JOIN observations AS seen ON seen.authority = counted.authority
    AND observed_at >= count_time AND observed_at < count_time + INTERVAL 1 HOUR
WHERE count_point_id IS NOT NULL
GROUP BY ALL
