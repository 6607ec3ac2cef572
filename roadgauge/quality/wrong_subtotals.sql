-- The counts whose flow is not the sum of the motor classes.
-- needs: valid_counts
SELECT
    count_point_id, authority, count_time, received_at, flow,
    list_sum(classes[2:6])::BIGINT AS class_sum, flow - class_sum AS difference,
    EXISTS (
        SELECT 1
        FROM valid_counts AS later
        WHERE later.count_point_id = wrong.count_point_id AND later.count_time = wrong.count_time
            AND later.received_at > wrong.received_at AND later.flow = list_sum(later.classes[2:6])
    ) AS corrected
FROM valid_counts AS wrong
WHERE flow <> class_sum
