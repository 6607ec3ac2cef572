-- The merged values that have a match.
-- needs: merged_values, matches, text_keys
SELECT merged_values.*, weather, key AS weather_id
FROM merged_values JOIN matches USING (authority, count_time) JOIN text_keys ON text = weather
