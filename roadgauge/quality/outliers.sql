-- The daytime values far from their site's median.
-- needs: current_counts, vehicle_type_dimension
WITH daytime AS (
    SELECT count_point_id, count_time, vehicle_type_id, classes[vehicle_type_id] AS count
    FROM current_counts, vehicle_type_dimension
    WHERE hour BETWEEN 7 AND 18
), centres AS (
    SELECT count_point_id, vehicle_type_id, median(count::DOUBLE) AS median
    FROM daytime
    GROUP BY ALL
    HAVING count(*) >= 24
), spreads AS (
    SELECT count_point_id, vehicle_type_id, median, median(abs(count - median)) AS mad
    FROM daytime JOIN centres USING (count_point_id, vehicle_type_id)
    GROUP BY ALL
)
SELECT daytime.*, median, mad
FROM daytime JOIN spreads USING (count_point_id, vehicle_type_id)
WHERE abs(count - median) > 8 * greatest(mad, 1)
