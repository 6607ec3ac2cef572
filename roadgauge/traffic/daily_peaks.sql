-- Each counting day's total, busiest hour and busiest three hours.
-- needs: current_flows
WITH spans AS (
    SELECT
        count_point_id, count_day, opening.hour, opening.flow,
        if(count(*) = 3, sum(inside.flow), NULL)::BIGINT AS span_total
    FROM current_flows AS opening JOIN current_flows AS inside USING (count_point_id, count_day)
    WHERE inside.hour BETWEEN opening.hour AND opening.hour + 2
    GROUP BY ALL
)
SELECT
    count_point_id, count_day, count(*)::INT AS hours, sum(flow)::BIGINT AS total,
    first(hour ORDER BY flow DESC, hour) AS peak_hour, max(flow) AS peak_flow,
    first(hour ORDER BY span_total DESC, hour) FILTER (span_total IS NOT NULL) AS busiest_start,
    max(span_total) AS busiest_total
FROM spans
GROUP BY ALL
