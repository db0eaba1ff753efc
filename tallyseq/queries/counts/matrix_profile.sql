-- uses: matrix_cells
SELECT sample_id, count(*) AS n_rows, count(DISTINCT gene_id) AS n_genes,
       count(*) FILTER (raw_count IS NULL) AS n_null,
       count(*) FILTER (NOT isfinite(raw_count)) AS n_not_finite,
       count(*) FILTER (isfinite(raw_count) AND raw_count < 0) AS n_negative,
       count(*) FILTER (raw_count = 0) AS n_zero,
       count(*) FILTER (isfinite(raw_count) AND raw_count > 0) AS n_positive
FROM matrix_cells GROUP BY ALL
