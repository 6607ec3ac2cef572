-- The best split of each site's yearly means into two levels.
-- needs: current_flows
WITH series AS (
    SELECT count_point_id, year, avg(flow) AS level
    FROM current_flows
    WHERE hour BETWEEN 7 AND 18
    GROUP BY ALL
), sides AS (
    SELECT
        count_point_id, split.year AS shift_year, series.year >= split.year AS is_later,
        count(*) AS size, avg(series.level) AS mean, var_pop(series.level) * count(*) AS squares
    FROM series AS split JOIN series USING (count_point_id)
    GROUP BY ALL
    HAVING count(*) >= 3
), best AS (
    SELECT
        count_point_id, sum(size)::INT AS years, shift_year,
        max(mean) FILTER (NOT is_later) AS mean_before, max(mean) FILTER (is_later) AS mean_after
    FROM sides
    GROUP BY count_point_id, shift_year
    HAVING count(*) = 2
    QUALIFY sum(squares) <= min(sum(squares)) OVER (PARTITION BY count_point_id) * (1 + 1e-9)
)
SELECT *, mean_after / nullif(mean_before, 0) AS ratio
FROM best
QUALIFY shift_year = min(shift_year) OVER (PARTITION BY count_point_id)
