-- Each site's seasonally adjusted mean daily flow per year.
-- needs: daily_flows, seasonal_factors
SELECT
    count_point_id, year(count_day)::INT AS year, count(*) AS days,
    count(*) FILTER (measured) AS measured_days,
    avg(if(factor > 0, daily_flow / factor, daily_flow)) AS average_daily_flow
FROM daily_flows
LEFT JOIN seasonal_factors ON month = month(count_day) AND weekday = isodow(count_day)
WHERE daily_flow IS NOT NULL
GROUP BY ALL
