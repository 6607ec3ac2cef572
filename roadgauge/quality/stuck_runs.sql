-- Three or more consecutive hours with the same figures.
-- needs: current_counts
SELECT
    count_point_id, min(count_time) AS first_time, max(count_time) AS last_time,
    count(*) AS hours, flow
FROM (
    SELECT
        *,
        count_time - to_hours(
            row_number() OVER (PARTITION BY count_point_id, classes ORDER BY count_time)
        ) AS run
    FROM current_counts
)
GROUP BY count_point_id, classes, flow, run
HAVING count(*) >= 3 AND flow > 0
