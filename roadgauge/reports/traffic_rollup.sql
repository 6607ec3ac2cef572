-- Traffic for everything, then by year, region and authority.
-- needs: listed_facts
SELECT
    (3 - grouping(year) - grouping(region_name) - grouping(authority))::INT AS depth,
    year, region_name, authority, count(*) AS fact_rows, sum(count)::BIGINT AS total,
    count(DISTINCT count_day) AS days
FROM listed_facts
WHERE vehicle_type_id <= 6
GROUP BY ROLLUP (year, region_name, authority)
HAVING count(*) > 0
