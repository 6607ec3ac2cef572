-- The unmatched hours with the nearest entry from their region.
-- needs: counted_hours, matches, timeline, region_members
WITH unmatched AS (
    SELECT * FROM counted_hours ANTI JOIN matches USING (authority, count_time)
), borrowed AS (
    SELECT unmatched.authority, count_time, other.authority AS donor, observed_at, weather
    FROM unmatched
    JOIN region_members AS own ON own.authority = unmatched.authority
    JOIN region_members AS other ON other.region_ons_code = own.region_ons_code
    JOIN timeline ON timeline.authority = other.authority
    WHERE other.authority <> own.authority
        AND observed_at > count_time - INTERVAL 48 HOURS
        AND observed_at < count_time + INTERVAL 48 HOURS
    QUALIFY 1 = row_number() OVER (
        PARTITION BY unmatched.authority, count_time
        ORDER BY abs(epoch(observed_at) - epoch(count_time)), observed_at DESC, other.authority
    )
)
SELECT * FROM unmatched LEFT JOIN borrowed USING (authority, count_time)
