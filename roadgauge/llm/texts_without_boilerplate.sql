-- Every document without the lines that ten or more sources have.
WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row, *, string_split(text, chr(10)) AS parts FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (
        SELECT row, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
        FROM numbered
    )
), widespread AS (
    SELECT trimmed FROM (SELECT DISTINCT trimmed, source FROM lines WHERE trimmed <> '')
    GROUP BY trimmed HAVING count(*) >= 10
), staying AS (
    SELECT row, count(*) AS n_lines, string_agg(line, chr(10) ORDER BY position) AS rest
    FROM lines ANTI JOIN widespread USING (trimmed)
    GROUP BY row
)
SELECT
    doc_id,
    if(text IS NULL, NULL, coalesce(rest, '')) AS text,
    coalesce(len(parts) - coalesce(n_lines, 0), 0) AS n_removed_lines,
    coalesce(length(numbered.text) - coalesce(length(rest), 0), 0) AS n_removed_chars
FROM numbered LEFT JOIN staying USING (row)
