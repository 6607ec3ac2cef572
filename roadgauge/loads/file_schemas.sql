-- The inferred type of each count file's columns.
-- needs: csv_lines, csv_data_lines
WITH header_columns AS (
    SELECT file_id, generate_subscripts(fields, 1)::INT AS position, unnest(fields) AS column_name
    FROM csv_lines
    WHERE is_header
), cells AS (
    SELECT
        file_id, generate_subscripts(fields, 1) AS position, unnest(fields) AS text,
        regexp_full_match(text, '-?[0-9]+') AS is_whole
    FROM csv_data_lines
), typed AS (
    SELECT
        file_id, position, column_name,
        CASE
            WHEN bool_and(is_whole AND try_cast(text AS INT) IS NOT NULL) THEN 'int'
            WHEN bool_and(is_whole AND try_cast(text AS BIGINT) IS NOT NULL) THEN 'bigint'
            WHEN bool_and(regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?')) THEN 'double'
            ELSE 'string'
        END AS data_type,
        count(text) AS filled
    FROM header_columns LEFT JOIN (SELECT * FROM cells WHERE text <> '') USING (file_id, position)
    GROUP BY file_id, position, column_name
), usual AS (
    SELECT column_name, data_type AS usual_type
    FROM typed
    GROUP BY column_name, data_type
    QUALIFY 1 = row_number() OVER (
        PARTITION BY column_name
        ORDER BY count(*) DESC, list_position(['int', 'bigint', 'double', 'string'], data_type)
    )
)
SELECT typed.*, data_type <> usual_type AS drifted FROM typed JOIN usual USING (column_name)
