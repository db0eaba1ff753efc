-- uses: stage_expression, loads_with_matrix
-- uses: upserted_rows(loads = loads_with_matrix, previous = stage_expression, run_no = 2) as staged
SELECT sample_id, count(*) AS n_genes,
       count(*) FILTER (loaded_at = (SELECT max(loaded_at) FROM loads_with_matrix WHERE run_no = 2)) AS n_new_genes,
       count(*) FILTER (qc_pass) AS n_passing_genes, sum(tpm) AS total_tpm, max(loaded_at) AS last_loaded_at
FROM staged GROUP BY sample_id
