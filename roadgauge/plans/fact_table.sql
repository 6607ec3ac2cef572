-- The warehouse's fact table under the default options.
-- needs: facts
SELECT authority AS local_authority_ons_code, weather_id, date_id, hour, vehicle_type_id, count
FROM facts
