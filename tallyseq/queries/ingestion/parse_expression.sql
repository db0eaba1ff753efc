-- uses: table_cells
SELECT file_name, line_no, column_no, gene_id, sample_id, raw_count FROM table_cells
