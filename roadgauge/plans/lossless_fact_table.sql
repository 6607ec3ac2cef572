-- The fact table with every measurement kept.
-- needs: class_values, matches, text_keys, date_keys
SELECT
    authority AS local_authority_ons_code, coalesce(key, -1) AS weather_id, date_id, hour,
    vehicle_type_id, count
FROM class_values
JOIN date_keys ON date = count_day
LEFT JOIN matches USING (authority, count_time)
LEFT JOIN text_keys ON text = weather
