-- Each site's runs under one authority.
-- needs: current_counts
WITH changes AS (
    SELECT *, authority IS DISTINCT FROM lag(authority) OVER in_time AS changed
    FROM current_counts
    WINDOW in_time AS (PARTITION BY count_point_id ORDER BY count_time)
), numbered AS (
    SELECT *, count_if(changed) OVER in_time::INT AS version
    FROM changes
    WINDOW in_time AS (PARTITION BY count_point_id ORDER BY count_time)
)
SELECT
    count_point_id, version, authority, min(count_time) AS valid_from,
    lead(min(count_time)) OVER (PARTITION BY count_point_id ORDER BY version) AS valid_to,
    count(*) AS counts
FROM numbered
GROUP BY count_point_id, version, authority
