-- The authorities and years with at least 0.2% of the counts.
-- needs: valid_counts
SELECT authority, year, count(*) AS counts
FROM valid_counts
GROUP BY ALL
HAVING count(*) * 500 >= (SELECT count(*) FROM valid_counts)
