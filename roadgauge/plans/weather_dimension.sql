-- Every condition under its key, and unknown weather.
-- needs: log_lines, text_keys
SELECT DISTINCT key AS id, weather FROM log_lines JOIN text_keys ON text = weather
UNION ALL
SELECT -1, 'Not defined'
