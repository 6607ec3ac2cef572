-- Every line of the count files with its fields, null if it has none.
SELECT
    *,
    line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header,
    if(is_header AND starts_with(value, chr(65279)), value[2:], value) AS line,
    if(
        regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*'),
        list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        ),
        NULL
    ) AS fields
FROM count_file_lines
