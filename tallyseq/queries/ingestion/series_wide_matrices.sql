-- uses: table_data_lines, table_cells
WITH lists AS (
    SELECT file_name, line_no, list(sample_id ORDER BY column_no) AS sample_ids,
           list(raw_count ORDER BY column_no) AS raw_counts
    FROM table_cells GROUP BY ALL
)
SELECT file_name, line_no, fields[1] AS gene_id,
       coalesce(sample_ids, []) AS sample_ids, coalesce(raw_counts, []) AS raw_counts
FROM table_data_lines LEFT JOIN lists USING (file_name, line_no)
WHERE len(fields) = len(header)
