-- The default calendar.
-- needs: date_keys
SELECT date_id AS id, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day
FROM date_keys
WHERE year(date) BETWEEN 2000 AND 2018
