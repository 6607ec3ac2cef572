-- The interpolated hours inside each counting day.
-- needs: current_flows
WITH absent AS (
    SELECT count_point_id, count_day, unnest(range(24)) AS missing
    FROM (SELECT DISTINCT count_point_id, count_day FROM current_flows)
    EXCEPT
    SELECT count_point_id, count_day, hour FROM current_flows
), enclosed AS (
    SELECT
        count_point_id, count_day, missing,
        max(hour) FILTER (hour < missing) AS earlier,
        min(hour) FILTER (hour > missing) AS later,
        arg_max(flow::DOUBLE, hour) FILTER (hour < missing) AS earlier_flow,
        arg_min(flow::DOUBLE, hour) FILTER (hour > missing) AS later_flow
    FROM absent JOIN current_flows USING (count_point_id, count_day)
    GROUP BY count_point_id, count_day, missing
)
SELECT
    count_point_id, count_day + to_hours(missing) AS count_time,
    (earlier_flow * (later - missing) + later_flow * (missing - earlier)) / (later - earlier)
        AS flow_estimate,
    later - earlier - 1 AS gap_hours
FROM enclosed
WHERE earlier IS NOT NULL AND later IS NOT NULL
