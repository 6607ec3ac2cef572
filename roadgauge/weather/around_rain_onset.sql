-- Mean traffic by hours since rain set in.
-- needs: current_counts, timeline
SELECT
    floor((epoch(count_time) - epoch(observed_at)) / 3600)::INT AS offset_hours,
    count(*) AS pairs, count(DISTINCT (authority, observed_at)) AS onsets,
    avg(pedal_cycles) AS mean_cycles, avg(flow) AS mean_flow
FROM timeline JOIN current_counts USING (authority)
WHERE is_rainy AND NOT was_rainy AND observed_at <= previous_at + INTERVAL 6 HOURS
    AND count_time >= observed_at - INTERVAL 6 HOURS AND count_time < observed_at + INTERVAL 6 HOURS
GROUP BY ALL
