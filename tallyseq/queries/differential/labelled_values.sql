-- The intermediate rows of samples that have exactly one condition.
-- uses: build_gene_expression, sample_sides
SELECT gene_id, sample_id, tpm, log2_tpm_plus1 AS value, is_tumor
FROM build_gene_expression JOIN sample_sides USING (sample_id) WHERE is_tumor <> is_normal
