-- Measured or expanded 24-hour flows.
-- needs: current_flows
SELECT
    count_point_id, count_day, daytime_flow, measured,
    if(
        measured,
        counted,
        daytime_flow * sum(counted) FILTER (measured) OVER same_weekday
            / nullif(sum(daytime_flow) FILTER (measured) OVER same_weekday, 0)
    )::DOUBLE AS daily_flow
FROM (
    SELECT
        count_point_id, count_day, sum(flow) AS counted, count(*) = 24 AS measured,
        sum(flow) FILTER (hour BETWEEN 7 AND 18)::BIGINT AS daytime_flow
    FROM current_flows
    GROUP BY count_point_id, count_day
    HAVING count(*) FILTER (hour BETWEEN 7 AND 18) = 12
)
WINDOW same_weekday AS (PARTITION BY isodow(count_day))
