-- The current counts with their key's first arrival.
-- needs: current_counts, valid_counts
SELECT
    count_point_id, count_time, authority,
    pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches,
    lgvs, all_hgvs, all_motor_vehicles, received_at, first_received_at
FROM current_counts
JOIN (
    SELECT count_point_id, count_time, min(received_at) AS first_received_at
    FROM valid_counts
    GROUP BY ALL
) USING (count_point_id, count_time)
