-- The flow of a full year's 30th busiest hour: measured at long counts, and scaled up at short ones.
-- needs: current_flows
WITH trusted AS (
    SELECT *, month(count_day) AS month, isodow(count_day) AS weekday
    FROM (
        SELECT *, [two_wheeled_motor_vehicles, cars_and_taxis, buses_and_coaches, lgvs, all_hgvs] AS motor
        FROM current_flows
    )
    WHERE flow = list_sum(motor)
        AND list_min(motor || [pedal_cycles]) >= 0
        AND NOT list_contains(motor || [pedal_cycles, flow], 9999)
), seasons AS (
    SELECT month, weekday, sum(flow) / nullif(sum(baseline), 0) AS factor
    FROM (
        SELECT *, avg(flow) OVER site_hour AS baseline
        FROM trusted
        WINDOW site_hour AS (PARTITION BY count_point_id, hour)
        QUALIFY count(*) OVER site_hour >= 2
    )
    GROUP BY ALL
), peaks AS (
    SELECT
        count_point_id, year,
        quantile_cont(flow / coalesce(nullif(factor, 0), 1), 0.875) AS usual_peak
    FROM trusted LEFT JOIN seasons USING (month, weekday)
    WHERE hour BETWEEN 7 AND 18
    GROUP BY ALL
), site_years AS (
    SELECT
        count_point_id, year, count(*) AS hours, usual_peak,
        if(count(*) >= 336, (count(*) * 30 + 8783) // 8784, NULL)::INT AS position,
        list(flow ORDER BY flow DESC) AS flows
    FROM trusted JOIN peaks USING (count_point_id, year)
    WHERE flow <= 4 * usual_peak + 10.5
    GROUP BY count_point_id, year, usual_peak
    HAVING count(*) >= 8
)
SELECT
    count_point_id, year, hours, usual_peak, position,
    coalesce(
        flows[position],
        usual_peak * (SELECT median(round(flows[position] / nullif(usual_peak, 0), 3)) FROM site_years),
        usual_peak
    ) AS flow
FROM site_years
