-- The nearest entry of each counted hour at any distance, the later of two.
-- needs: counted_hours, timeline
SELECT authority, count_time, observed_at, weather
FROM counted_hours JOIN timeline USING (authority)
WHERE 2 * epoch(count_time) >= coalesce(epoch(previous_at) + epoch(observed_at), '-inf'::DOUBLE)
    AND 2 * epoch(count_time) < coalesce(epoch(observed_at) + epoch(next_at), 'inf'::DOUBLE)
