-- The weather dimension with line counts and first arrivals.
-- needs: log_lines, text_keys
SELECT key AS id, weather, count(*) AS line_count, min(received_at) AS first_received_at
FROM log_lines JOIN text_keys ON text = weather
GROUP BY ALL
UNION ALL
SELECT -1, 'Not defined', 0, NULL
