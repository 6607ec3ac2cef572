-- Each spelling's most frequent equivalent.
-- needs: observations, text_keys
SELECT weather, observations, normal_form, canonical, key AS canonical_id
FROM (
    SELECT
        *,
        first(weather) OVER (PARTITION BY normal_form ORDER BY observations DESC, weather)
            AS canonical
    FROM (
        SELECT
            weather, count(*) AS observations,
            translate(
                trim(regexp_replace(nfc_normalize(weather), '[ \t\x{A0}]+', ' ', 'g'), ' '),
                'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ) AS normal_form
        FROM observations
        GROUP BY weather
    )
)
JOIN text_keys ON text = canonical
