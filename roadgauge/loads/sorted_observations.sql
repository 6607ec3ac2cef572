-- The observations numbered by authority, time and line.
-- needs: observations
SELECT
    row_number() OVER (ORDER BY authority, observed_at, line_no) AS seq,
    line_no, authority, observed_at, weather
FROM observations
