-- The known log expression values of the intermediate table.
-- uses: build_gene_expression
SELECT gene_id, sample_id, log2_tpm_plus1 AS value FROM build_gene_expression WHERE log2_tpm_plus1 IS NOT NULL
