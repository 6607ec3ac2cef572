-- Total traffic per region, year and class.
-- needs: listed_facts, date_dimension
SELECT region_name, dates.year, type_name, sum(count)::BIGINT AS total
FROM listed_facts JOIN date_dimension AS dates ON id = date_id
GROUP BY ALL
