-- Traffic per condition against the same sites' other counts.
-- needs: current_counts, matches, vehicle_type_dimension
SELECT
    weather, type_name, count(*) AS counts, sum(value)::BIGINT AS observed,
    sum(others) AS expected, sum(value) / nullif(sum(others), 0) AS ratio
FROM (
    SELECT
        weather, type_name, classes[vehicle_type_id] AS value,
        avg(value) OVER (
            PARTITION BY count_point_id, hour, type_name ORDER BY count_time
            ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
        ) AS others
    FROM current_counts JOIN matches USING (authority, count_time), vehicle_type_dimension
    WHERE list_min(classes) >= 0
)
WHERE others IS NOT NULL
GROUP BY ALL
