-- Total traffic per decade and hour.
-- needs: listed_facts, date_dimension
SELECT (dates.year // 10 * 10)::BIGINT AS decade, hour, sum(count)::BIGINT AS total
FROM listed_facts JOIN date_dimension AS dates ON id = date_id
GROUP BY ALL
