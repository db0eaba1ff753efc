-- The data lines of every series file, split into fields, beside the fields of its header.
WITH marked AS (
    SELECT *, last_value(CASE WHEN line_text IN ('!series_matrix_table_begin', '!series_matrix_table_end')
                              THEN line_text END IGNORE NULLS)
              OVER (PARTITION BY file_name ORDER BY line_no) AS marker
    FROM series_lines
), table_lines AS (
    SELECT file_name, line_no, line_text,
           list_transform(string_split(line_text, chr(9)), lambda field: trim(field, '" ')) AS fields,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS place
    FROM marked
    WHERE marker = '!series_matrix_table_begin' AND line_text <> marker
      AND NOT starts_with(line_text, '!Sample_')
)
SELECT line.file_name, line.line_no, line.line_text, line.fields, head.fields AS header
FROM table_lines line JOIN table_lines head USING (file_name)
WHERE head.place = 1 AND line.place > 1
