-- The traffic lost by merging equal values.
-- needs: class_values, merged_values
SELECT *, site_total - merged_total AS lost
FROM (
    SELECT authority, year, vehicle_type_id, sum(count)::BIGINT AS raw_total
    FROM class_values
    GROUP BY ALL
)
JOIN (
    SELECT authority, year, vehicle_type_id, sum(count)::BIGINT AS site_total
    FROM (
        SELECT DISTINCT authority, year, vehicle_type_id, count_point_id, count_time, count
        FROM class_values
    )
    GROUP BY ALL
) USING (authority, year, vehicle_type_id)
JOIN (
    SELECT authority, year, vehicle_type_id, sum(count)::BIGINT AS merged_total
    FROM merged_values
    GROUP BY ALL
) USING (authority, year, vehicle_type_id)
