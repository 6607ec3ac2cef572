-- The current counts added up per authority and hour.
-- needs: current_counts
SELECT
    authority, count_time, count(*) AS sites, sum(pedal_cycles)::BIGINT AS cycles,
    sum(flow)::BIGINT AS flow
FROM current_counts
GROUP BY ALL
