-- The readable log lines.
-- needs: log_lines
SELECT
    line_no, received_at, authority, observed_at, weather,
    regexp_matches(weather, '(^|[^A-Za-z])[Rr][Aa][Ii][Nn]($|[^A-Za-z])') AS is_rainy
FROM log_lines
WHERE status = 'ok'
