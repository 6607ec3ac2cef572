-- Per authority, the facts that dimension joins lose or multiply.
-- needs: facts, authority_dimension, date_dimension, weather_dimension
SELECT
    authority, fact_rows, total, coalesce(listings, 0) AS dimension_rows,
    CASE dimension_rows WHEN 0 THEN 'lost' WHEN 1 THEN 'ok' ELSE 'multiplied' END AS status,
    outside_calendar, ambiguous_weather
FROM (
    SELECT
        authority, count(*) AS fact_rows, sum(count)::BIGINT AS total,
        count(*) FILTER (date_id NOT IN (SELECT id FROM date_dimension)) AS outside_calendar,
        count(*) FILTER (
            weather_id IN (SELECT id FROM weather_dimension GROUP BY id HAVING count(*) > 1)
        ) AS ambiguous_weather
    FROM facts
    GROUP BY authority
)
LEFT JOIN (
    SELECT local_authority_ons_code AS authority, count(*) AS listings
    FROM authority_dimension
    GROUP BY ALL
) USING (authority)
