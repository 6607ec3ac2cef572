-- Yearly totals of the facts received by mid-2011, with 2011 reloaded.
-- needs: facts
SELECT
    year, vehicle_type_id, count(*) AS fact_rows, sum(count)::BIGINT AS total,
    sum(weather_id)::BIGINT AS weather_id_sum
FROM facts
WHERE year = 2011 OR first_received_at < '2011-07-01'
GROUP BY ALL
