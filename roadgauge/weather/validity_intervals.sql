-- Each entry's span between the midpoints with its neighbours.
-- needs: timeline
SELECT
    authority, observed_at, weather,
    make_timestamp((epoch_us(previous_at) + epoch_us(observed_at)) // 2) AS valid_from,
    make_timestamp((epoch_us(observed_at) + epoch_us(next_at)) // 2) AS valid_to
FROM timeline
