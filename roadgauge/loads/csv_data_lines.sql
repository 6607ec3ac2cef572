-- The data lines of the count files, with their header's names.
-- needs: csv_lines
SELECT
    data.file_id, data.line_no, data.area, header.fields AS names,
    if(len(data.fields) = len(header.fields), data.fields, NULL) AS fields
FROM csv_lines AS data JOIN csv_lines AS header ON header.file_id = data.file_id
WHERE header.is_header AND NOT data.is_header AND data.line NOT IN ('', header.line)
