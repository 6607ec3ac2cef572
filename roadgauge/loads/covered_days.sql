-- Every day of the default calendar's years and of the counted years.
-- needs: valid_counts
SELECT unnest(range(make_date(year, 1, 1), make_date(year + 1, 1, 1), INTERVAL 1 DAY))::DATE AS date
FROM (SELECT year FROM valid_counts UNION SELECT range FROM range(2000, 2019))
