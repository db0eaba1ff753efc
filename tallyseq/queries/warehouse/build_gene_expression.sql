-- uses: stage_expression, expression_classes, expressed_rows(staged = stage_expression) as expressed
SELECT gene_id, sample_id, raw_count, tpm, log2_tpm_plus1, expression_class, coeff_of_variation,
       pct_zero_samples, starts_with(gene_id, 'MT-') AS is_mitochondrial
FROM expressed JOIN expression_classes ON gene_mean >= lowest_mean AND gene_mean < mean_limit
