-- Yearly growth on the same sites and hours.
-- needs: current_flows
WITH cells AS (
    SELECT authority, count_point_id, hour, year, avg(flow) AS mean FROM current_flows GROUP BY ALL
)
SELECT
    authority, later.year, count(DISTINCT count_point_id) AS sites, count(*) AS pairs,
    sum(earlier.mean) AS flow_before, sum(later.mean) AS flow_now,
    sum(later.mean) / nullif(sum(earlier.mean), 0) AS ratio
FROM cells AS later JOIN cells AS earlier USING (authority, count_point_id, hour)
WHERE later.year = earlier.year + 1
GROUP BY ALL
