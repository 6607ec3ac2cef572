-- Seven rows per valid count.
-- needs: valid_counts, vehicle_type_dimension
SELECT *, classes[vehicle_type_id] AS count FROM valid_counts, vehicle_type_dimension
