-- The 15 largest facts.
-- needs: facts
SELECT
    row_number() OVER (ORDER BY count DESC, authority, count_time, vehicle_type_id)::INT
        AS position,
    authority, count_time, type_name, weather, count
FROM facts
QUALIFY position <= 15
