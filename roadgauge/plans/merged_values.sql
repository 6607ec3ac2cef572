-- The distinct values per authority, hour and class, with their first arrival.
-- needs: class_values, date_keys
SELECT
    authority, count_time, count_day, year, hour, date_id, vehicle_type_id, type_name, count,
    min(received_at) AS first_received_at
FROM class_values JOIN date_keys ON date = count_day
GROUP BY ALL
