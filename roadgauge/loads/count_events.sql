-- The accepted counts with timestamp and date key, undated ones in 1970.
-- needs: checked_counts, date_keys
SELECT
    count_point_id, local_authoirty_ons_code AS authority, count_time,
    epoch_ms(count_time) AS epoch_ms, date_id, hour, is_fallback,
    pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches,
    lgvs, all_hgvs, all_motor_vehicles
FROM (
    SELECT
        *,
        count_date IS NULL OR length(count_date) < 10 OR length(hour::VARCHAR) > 2 AS is_fallback,
        CASE
            WHEN is_fallback THEN TIMESTAMP '1970-01-01'
            WHEN hour BETWEEN 0 AND 23 THEN count_day + to_hours(hour)
        END AS count_time
    FROM checked_counts
    WHERE hour IS NOT NULL AND list_count(classes) = 7
)
JOIN date_keys ON date = count_time::DATE
