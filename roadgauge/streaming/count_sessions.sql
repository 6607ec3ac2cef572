-- Each site's runs of counted hours less than four hours apart.
-- needs: valid_counts
WITH counted AS (
    SELECT
        count_point_id, count_time, max(flow) AS flow,
        lag(count_time) OVER (PARTITION BY count_point_id ORDER BY count_time) AS previous_time
    FROM valid_counts
    WHERE count_point_id IS NOT NULL
    GROUP BY count_point_id, count_time
), numbered AS (
    SELECT
        *,
        sum(if(count_time < previous_time + INTERVAL 4 HOURS, 0, 1))
            OVER (PARTITION BY count_point_id ORDER BY count_time) AS session
    FROM counted
)
SELECT
    count_point_id, min(count_time) AS first_time, max(count_time) AS last_time,
    count(*) AS hours, max(flow) AS max_flow
FROM numbered
GROUP BY count_point_id, session
