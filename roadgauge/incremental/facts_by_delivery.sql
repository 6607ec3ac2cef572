-- The facts with the first delivery that held them.
-- needs: facts
SELECT
    authority AS local_authority_ons_code, weather_id, date_id, hour, vehicle_type_id, count,
    CASE
        WHEN first_received_at < '2010-01-01' THEN 1
        WHEN first_received_at < '2016-01-01' THEN 2
        ELSE 3
    END AS batch
FROM facts
