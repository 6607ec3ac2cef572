-- Each authority's observations by how their adjacent lines lie.
-- needs: adjacent_lines
SELECT
    authority, count(*) AS observations,
    count(*) FILTER (cause = 'in_order') AS in_order,
    count(*) FILTER (cause = 'at_upload_edge') AS at_upload_edge,
    count(*) FILTER (cause = 'repeated_time') AS repeated_time,
    count(*) FILTER (cause = 'inverted') AS inverted,
    count(*) FILTER (cause = 'displaced') AS displaced
FROM (
    SELECT
        authority,
        CASE
            WHEN above_at IS NULL OR below_at IS NULL THEN 'at_upload_edge'
            WHEN observed_at IN (above_at, below_at) THEN 'repeated_time'
            WHEN observed_at BETWEEN above_at AND below_at THEN 'in_order'
            WHEN above_at < below_at THEN 'displaced'
            ELSE 'inverted'
        END AS cause
    FROM adjacent_lines
)
GROUP BY ALL
