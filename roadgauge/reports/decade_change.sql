-- The two decades' mean cycles, buses and lorries per hour.
-- needs: listed_facts
SELECT *, mean_2010s / nullif(mean_2000s, 0) AS ratio
FROM (
    SELECT
        type_name, hour,
        count(*) FILTER (year < 2010) AS facts_2000s,
        count(*) FILTER (year >= 2010) AS facts_2010s,
        avg(count) FILTER (year < 2010) AS mean_2000s,
        avg(count) FILTER (year >= 2010) AS mean_2010s
    FROM listed_facts
    WHERE vehicle_type_id IN (1, 4, 6) AND year BETWEEN 2000 AND 2018
    GROUP BY ALL
)
