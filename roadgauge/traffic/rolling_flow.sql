-- Each authority's counts, sites and mean flow over the last 365 days.
-- needs: current_flows
SELECT
    authority, days.count_day,
    avg(flow) FILTER (earlier.count_day = days.count_day) AS day_mean,
    count(*) AS window_counts, count(DISTINCT count_point_id) AS window_sites,
    avg(flow) AS window_mean
FROM (SELECT DISTINCT authority, count_day FROM current_flows) AS days
JOIN current_flows AS earlier USING (authority)
WHERE earlier.count_day BETWEEN days.count_day - 364 AND days.count_day
GROUP BY authority, days.count_day
