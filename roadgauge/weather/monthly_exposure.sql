-- The seconds that each condition held per authority and month.
-- needs: validity_intervals
WITH held AS (
    SELECT
        authority, weather,
        greatest(valid_from, observed_at - INTERVAL 48 HOURS) AS since,
        least(valid_to, observed_at + INTERVAL 48 HOURS) AS until,
        (date_trunc('month', observed_at) + to_months(range::INT))::DATE AS month_start
    FROM validity_intervals, range(-1, 2)
), pieces AS (
    SELECT
        *,
        epoch(least(until, month_start + INTERVAL 1 MONTH)) - epoch(greatest(since, month_start))
            AS length
    FROM held
)
SELECT
    authority, month_start, weather, sum(length)::BIGINT AS seconds,
    sum(length) / sum(sum(length)) OVER (PARTITION BY authority, month_start) AS share
FROM pieces
WHERE length > 0
GROUP BY authority, month_start, weather
