-- The keys that stand for several things.
-- needs: weather_dimension, valid_counts, date_keys, row_keys
SELECT kind, key_value, count(*) AS members
FROM (
    SELECT 'weather' AS kind, id AS key_value FROM weather_dimension
    UNION ALL
    SELECT 'date', date_id FROM date_keys WHERE date IN (SELECT count_day FROM valid_counts)
    UNION ALL
    SELECT 'count_row', row_key FROM row_keys
)
GROUP BY ALL
HAVING count(*) > 1
