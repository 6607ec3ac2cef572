-- The current counts whose flow is not negative.
-- needs: current_counts
SELECT * FROM current_counts WHERE flow >= 0
