-- Each counted hour with every observation whose adjacent lines enclose it.
-- needs: counted_hours, adjacent_lines
SELECT authority, count_time, weather
FROM adjacent_lines JOIN counted_hours USING (authority)
WHERE above_at <> observed_at AND below_at <> observed_at
    AND epoch(count_time) >= (epoch(above_at) + epoch(observed_at)) / 2
    AND epoch(count_time) < (epoch(observed_at) + epoch(below_at)) / 2
    AND abs(epoch(count_time) - epoch(observed_at)) < 48 * 3600
