-- The minutes with several conditions.
-- needs: observations
SELECT
    authority, observed_at, count(*) AS observations, count(DISTINCT weather) AS conditions,
    min(weather) AS kept, last(weather ORDER BY received_at, line_no) AS last_received
FROM observations
GROUP BY ALL
HAVING conditions > 1
