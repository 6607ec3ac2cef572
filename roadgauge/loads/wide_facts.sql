-- The facts joined to all four dimensions.
-- needs: fact_table, authority_dimension, weather_dimension, date_dimension, vehicle_type_dimension
SELECT
    local_authority_ons_code, local_authority_name, region_name, year, month, day, hour, weather,
    type_name, count
FROM fact_table
JOIN authority_dimension USING (local_authority_ons_code)
JOIN weather_dimension ON weather_dimension.id = weather_id
JOIN date_dimension ON date_dimension.id = date_id
JOIN vehicle_type_dimension USING (vehicle_type_id)
