-- Flow per month and weekday against the same site and hour's mean.
-- needs: current_flows
SELECT
    month(count_day)::INT AS month, isodow(count_day)::INT AS weekday, count(*) AS counts,
    sum(flow) / nullif(sum(baseline), 0) AS factor
FROM (
    SELECT *, avg(flow) OVER site_hour AS baseline
    FROM current_flows
    WINDOW site_hour AS (PARTITION BY count_point_id, hour)
    QUALIFY count(*) OVER site_hour >= 2
)
GROUP BY ALL
