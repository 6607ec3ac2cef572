-- The regional totals that counts received from 2016 on change.
-- needs: listed_facts, date_dimension
SELECT
    region_name, dates.year, type_name,
    sum(count) FILTER (first_received_at < '2016-01-01')::BIGINT AS old_total,
    sum(count)::BIGINT AS new_total
FROM listed_facts JOIN date_dimension AS dates ON id = date_id
GROUP BY ALL
HAVING old_total IS DISTINCT FROM new_total
