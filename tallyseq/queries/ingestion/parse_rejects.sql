-- uses: table_data_lines, table_cells
SELECT file_name, line_no, 0 AS column_no,
       CASE WHEN len(fields) < len(header) THEN 'TOO_FEW_FIELDS' ELSE 'TOO_MANY_FIELDS' END AS reason,
       line_text AS rejected_text
FROM table_data_lines WHERE len(fields) <> len(header)
UNION ALL
SELECT file_name, line_no, column_no, CASE WHEN field = '' THEN 'EMPTY_CELL' ELSE 'NOT_A_NUMBER' END, field
FROM table_cells WHERE raw_count IS NULL
