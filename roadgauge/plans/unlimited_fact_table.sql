-- The fact table with weather from any distance.
-- needs: merged_values, nearest_entries, text_keys
SELECT
    authority AS local_authority_ons_code, key AS weather_id, date_id, hour, vehicle_type_id, count
FROM merged_values
JOIN nearest_entries USING (authority, count_time)
JOIN text_keys ON text = weather
