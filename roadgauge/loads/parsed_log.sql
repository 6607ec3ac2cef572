-- Every log line's status and, if readable, its observation.
-- needs: log_lines, observations, text_keys
SELECT line_no, status, seen.authority, seen.observed_at, seen.weather, key AS weather_id
FROM log_lines
LEFT JOIN observations AS seen USING (line_no)
LEFT JOIN text_keys ON text = seen.weather
