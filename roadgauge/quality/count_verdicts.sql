-- Delivered and distinct rows per area and verdict.
-- needs: checked_counts
SELECT area, verdict, count(*) AS row_count, count(DISTINCT delivered) AS distinct_rows
FROM checked_counts AS delivered
GROUP BY area, verdict
