-- The seven vehicle classes.
SELECT *
FROM (VALUES
    (1, 'pedal_cycles'),
    (2, 'two_wheeled_motor_vehicles'),
    (3, 'cars_and_taxis'),
    (4, 'buses_and_coaches'),
    (5, 'lgvs'),
    (6, 'all_hgvs'),
    (7, 'all_motor_vehicles')
) AS classes (vehicle_type_id, type_name)
