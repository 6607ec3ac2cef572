-- The key of every condition and authority code.
-- needs: log_lines
SELECT text, (word - if(word >= 2147483648, 4294967296, 0))::INT AS key
FROM (
    SELECT
        text,
        list_transform(range(1, length(text) + 1), lambda i: unicode(text[i])::BIGINT) AS points,
        flatten(list_transform(points, lambda p:
            if(p < 65536, [p], [55296 + (p - 65536) // 1024, 56320 + (p - 65536) % 1024])
        )) AS units,
        list_reduce([0::BIGINT] || units, lambda h, unit: (31 * h + unit) % 4294967296) AS word
    FROM (
        SELECT weather AS text FROM log_lines
        UNION
        SELECT local_authoirty_ons_code FROM traffic_counts
    )
    WHERE text IS NOT NULL
)
