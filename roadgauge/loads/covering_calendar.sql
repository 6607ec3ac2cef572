-- The calendar extended by the counted years.
-- needs: covered_days, date_keys
SELECT date_id AS id, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
FROM covered_days JOIN date_keys USING (date)
