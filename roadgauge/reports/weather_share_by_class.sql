-- The fraction of each class's traffic per condition.
-- needs: listed_facts, weather_dimension, traffic_by_class
SELECT weathers.weather, type_name, sum(count) / nullif(any_value(total), 0) AS share
FROM listed_facts
JOIN weather_dimension AS weathers ON id = weather_id
JOIN traffic_by_class USING (type_name)
GROUP BY ALL
