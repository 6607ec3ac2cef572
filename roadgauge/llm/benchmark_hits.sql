-- Every window of every benchmark item, compared with every run of words of every document.
WITH texts AS MATERIALIZED (
    SELECT
        row_number() OVER () AS row, doc_id, item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (
        SELECT doc_id, NULL AS item, text FROM documents
        UNION ALL
        SELECT NULL, coalesce(item_id::VARCHAR, ''), text FROM benchmark
    )
), words AS MATERIALIZED (
    SELECT
        row, item, size, position,
        list(word) OVER (
            PARTITION BY row ORDER BY position ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
        ) AS ahead
    FROM (
        SELECT
            row, item, least(len(words), 10) AS size,
            unnest(words) AS word, generate_subscripts(words, 1) AS position
        FROM texts
    )
), windows AS (
    SELECT DISTINCT item, size, ahead FROM words WHERE item IS NOT NULL AND len(ahead) = size
), runs AS (
    SELECT row, position, ahead[:sizes.size] AS ahead
    FROM words, (SELECT DISTINCT size FROM windows) AS sizes
    WHERE item IS NULL
), hits AS (
    SELECT row, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item)) AS items
    FROM (
        SELECT row, item, unnest(range(position, position + size)) AS word
        FROM runs JOIN windows USING (ahead)
    )
    GROUP BY row
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row)
WHERE item IS NULL
