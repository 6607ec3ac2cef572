-- The weather report with a column per class.
-- needs: weather_share_by_class
SELECT
    weather,
    avg(share) FILTER (type_name = 'pedal_cycles') AS pedal_cycles,
    avg(share) FILTER (type_name = 'two_wheeled_motor_vehicles') AS two_wheeled_motor_vehicles,
    avg(share) FILTER (type_name = 'cars_and_taxis') AS cars_and_taxis,
    avg(share) FILTER (type_name = 'buses_and_coaches') AS buses_and_coaches,
    avg(share) FILTER (type_name = 'lgvs') AS lgvs,
    avg(share) FILTER (type_name = 'all_hgvs') AS all_hgvs,
    avg(share) FILTER (type_name = 'all_motor_vehicles') AS all_motor_vehicles
FROM weather_share_by_class
GROUP BY ALL
