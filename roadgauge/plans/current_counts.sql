-- The last received valid count of each site and hour.
-- needs: valid_counts
SELECT *
FROM valid_counts
WHERE count_point_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY count_point_id, count_time ORDER BY received_at DESC, authority DESC, classes DESC
)
