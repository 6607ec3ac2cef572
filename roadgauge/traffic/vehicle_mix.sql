-- Each class's ranked share per authority and year.
-- needs: current_counts, vehicle_type_dimension
SELECT
    *,
    if(share IS NULL, NULL, rank() OVER (PARTITION BY year, type_name ORDER BY share DESC))::INT
        AS share_rank
FROM (
    SELECT *, total / nullif(sum(total) OVER (PARTITION BY authority, year), 0) AS share
    FROM (
        SELECT authority, year, type_name, sum(classes[vehicle_type_id])::BIGINT AS total
        FROM current_counts, vehicle_type_dimension
        WHERE vehicle_type_id <= 6 AND list_min(classes[1:6]) >= 0
        GROUP BY ALL
    )
)
