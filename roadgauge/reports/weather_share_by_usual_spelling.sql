-- The fraction of each class's traffic per usual spelling of a condition.
-- needs: listed_facts, spelling_map, traffic_by_class
SELECT
    canonical AS weather, type_name, sum(count)::BIGINT AS total,
    sum(count) / nullif(any_value(classes.total), 0) AS share
FROM listed_facts
JOIN spelling_map USING (weather)
JOIN traffic_by_class AS classes USING (type_name)
GROUP BY canonical, type_name
