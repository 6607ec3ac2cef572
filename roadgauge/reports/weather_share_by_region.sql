-- The percentage of a region's cycles, motorcycles and cars per condition.
-- needs: listed_facts
SELECT
    region_name, type_name, weather, sum(count)::BIGINT AS total,
    100 * sum(count) / nullif(sum(sum(count)) OVER (PARTITION BY region_name, type_name), 0)
        AS share_pct
FROM listed_facts
WHERE vehicle_type_id IN (1, 2, 3)
GROUP BY region_name, type_name, weather
