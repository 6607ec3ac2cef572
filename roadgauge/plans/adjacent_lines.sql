-- Each observation with the times of its authority's observations on the lines around it.
-- needs: observations
SELECT authority, line.observed_at, weather, above_at, below_at
FROM observations AS line
LEFT JOIN (
    SELECT line_no::HUGEINT + 1 AS line_no, authority, observed_at AS above_at FROM observations
) USING (line_no, authority)
LEFT JOIN (
    SELECT line_no::HUGEINT - 1 AS line_no, authority, observed_at AS below_at FROM observations
) USING (line_no, authority)
