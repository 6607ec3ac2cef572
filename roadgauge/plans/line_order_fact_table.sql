-- The fact table with neighbours taken from line order.
-- needs: merged_values, line_order_matches, text_keys
SELECT
    authority AS local_authority_ons_code, key AS weather_id, date_id, hour, vehicle_type_id, count
FROM merged_values
JOIN line_order_matches USING (authority, count_time)
JOIN text_keys ON text = weather
