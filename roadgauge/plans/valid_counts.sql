-- The counts that have an authority, a date, an hour and all classes.
-- needs: checked_counts
SELECT
    count_point_id, local_authoirty_ons_code AS authority, count_day, hour,
    count_day + to_hours(hour) AS count_time, year(count_day)::INT AS year,
    pedal_cycles, two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches,
    lgvs, all_hgvs, all_motor_vehicles, classes, all_motor_vehicles AS flow, received_at
FROM checked_counts
WHERE verdict = 'valid'
