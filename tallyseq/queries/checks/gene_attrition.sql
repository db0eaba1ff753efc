-- uses: build_gene_expression, condition_means, build_signatures, staging_funnel(member = gene_id) as funnel
SELECT *, CASE WHEN n_staged = 0 THEN 'NO_VALID_ROWS'
               WHEN n_passing = 0 THEN 'NO_PASSING_SAMPLE'
               WHEN gene_id NOT IN (SELECT gene_id FROM build_gene_expression) THEN 'TOO_SPARSE'
               WHEN gene_id NOT IN (SELECT gene_id FROM condition_means GROUP BY 1 HAVING count(mean_log2tpm) = 2)
                   THEN 'MISSING_CONDITION'
               WHEN gene_id NOT IN (SELECT gene_id FROM build_signatures) THEN 'SMALL_CHANGE'
               ELSE 'IN_SIGNATURES' END AS outcome
FROM funnel
