-- The ten busiest sites per region and year.
-- needs: current_flows, region_members
SELECT
    region_ons_code, year,
    row_number() OVER (
        PARTITION BY region_ons_code, year ORDER BY sum(flow) / count(*) DESC, count_point_id
    )::INT AS position,
    count_point_id, count(*) AS hours, avg(flow) AS mean_flow
FROM current_flows JOIN region_members USING (authority)
WHERE hour BETWEEN 7 AND 18
GROUP BY region_ons_code, year, count_point_id
QUALIFY position <= 10
