-- The nearest entry within 48 hours of each counted hour, the later of two.
-- needs: counted_hours, timeline
SELECT authority, count_time, observed_at, weather, is_rainy
FROM counted_hours JOIN timeline USING (authority)
WHERE observed_at > count_time - INTERVAL 48 HOURS AND observed_at < count_time + INTERVAL 48 HOURS
QUALIFY 1 = row_number() OVER (
    PARTITION BY authority, count_time
    ORDER BY abs(epoch(observed_at) - epoch(count_time)), observed_at DESC
)
