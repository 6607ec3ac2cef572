-- How the current counts differ from the first ones delivered.
-- needs: valid_counts, current_counts
WITH initial AS (
    SELECT *
    FROM valid_counts
    QUALIFY 1 = row_number() OVER (
        PARTITION BY count_point_id, count_time ORDER BY received_at, authority DESC, classes DESC
    )
), compared AS (
    SELECT
        final.authority, final.year, final.received_at > initial.received_at AS was_resent,
        final.authority <> initial.authority OR final.classes <> initial.classes AS differs,
        final.flow::BIGINT - initial.flow AS change,
        final.received_at::DATE - initial.received_at::DATE AS days
    FROM current_counts AS final JOIN initial USING (count_point_id, count_time)
)
SELECT
    authority, year, count(*) AS site_hours, count(*) FILTER (was_resent) AS resent,
    count(*) FILTER (differs) AS revised, sum(change)::BIGINT AS flow_change,
    max(days) FILTER (differs)::INT AS max_days_to_revision
FROM compared
GROUP BY ALL
