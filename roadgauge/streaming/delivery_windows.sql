-- Each area's arrivals over four-week windows.
-- needs: checked_counts
SELECT
    area, (date_trunc('week', received_at) - to_weeks(range::INT))::DATE AS window_start,
    count(*) AS row_count, count(*) FILTER (verdict <> 'valid') AS invalid,
    count(*) FILTER (received_at > count_time + INTERVAL 7 DAYS) AS late,
    max(date_diff('hour', count_time, date_trunc('hour', received_at))) AS max_delay_hours
FROM (
    SELECT *, if(verdict = 'valid', count_day + to_hours(hour), NULL) AS count_time
    FROM checked_counts
), range(4)
GROUP BY ALL
