-- The authorities connected by chains of shared sites.
-- needs: valid_counts
WITH RECURSIVE memberships AS (
    SELECT DISTINCT count_point_id, authority FROM valid_counts
), links AS (
    SELECT DISTINCT one.authority AS source, other.authority AS target
    FROM memberships AS one JOIN memberships AS other USING (count_point_id)
), reachable AS (
    SELECT DISTINCT authority, authority AS source FROM memberships
    UNION
    SELECT authority, target FROM reachable JOIN links USING (source)
), labelled AS (
    SELECT authority, min(source) AS group_code, count(*) AS group_size FROM reachable GROUP BY ALL
)
SELECT authority, group_code, group_size, group_sites
FROM labelled
JOIN (
    SELECT group_code, count(DISTINCT count_point_id) AS group_sites
    FROM labelled JOIN memberships USING (authority)
    GROUP BY ALL
) USING (group_code)
