-- The distinct authorities and times of the valid counts.
-- needs: valid_counts
SELECT DISTINCT authority, count_time FROM valid_counts
