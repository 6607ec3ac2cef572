-- Every valid count with its nearest entry within five days, the earlier of two.
-- needs: valid_counts, counted_hours, timeline, text_keys
SELECT count_point_id, authority, count_time, flow, coalesce(key, -1) AS weather_id, observed_at
FROM valid_counts
LEFT JOIN (
    SELECT authority, count_time, observed_at, weather
    FROM counted_hours JOIN timeline USING (authority)
    WHERE observed_at BETWEEN count_time - INTERVAL 120 HOURS AND count_time + INTERVAL 120 HOURS
    QUALIFY 1 = row_number() OVER (
        PARTITION BY authority, count_time
        ORDER BY abs(epoch(observed_at) - epoch(count_time)), observed_at
    )
) USING (authority, count_time)
LEFT JOIN text_keys ON text = weather
