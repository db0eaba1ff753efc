-- uses: table_data_lines, table_cells, infer_condition
WITH lines AS (
    SELECT file_name, count(*) FILTER (len(fields) = len(header)) AS n_genes,
           count(*) FILTER (len(fields) <> len(header)) AS n_rejected
    FROM table_data_lines GROUP BY ALL
), cells AS (
    SELECT file_name, count(DISTINCT column_no) AS n_samples, count(*) AS n_cells,
           count(*) - count(raw_count) AS n_null_cells
    FROM table_cells GROUP BY ALL
), labels AS (
    SELECT file_name, count(*) FILTER (condition = 'TUMOR') AS n_tumor,
           count(*) FILTER (condition = 'NORMAL') AS n_normal,
           count(*) FILTER (condition = 'UNKNOWN') AS n_unknown
    FROM infer_condition GROUP BY ALL
)
SELECT file_name, coalesce(n_genes, 0) AS n_genes, coalesce(n_samples, 0) AS n_samples,
       coalesce(n_cells, 0) AS n_cells, coalesce(n_null_cells, 0) AS n_null_cells,
       coalesce(n_rejected, 0) AS n_rejected, coalesce(n_tumor, 0) AS n_tumor,
       coalesce(n_normal, 0) AS n_normal, coalesce(n_unknown, 0) AS n_unknown
FROM (SELECT DISTINCT file_name FROM series_lines)
LEFT JOIN lines USING (file_name) LEFT JOIN cells USING (file_name) LEFT JOIN labels USING (file_name)
