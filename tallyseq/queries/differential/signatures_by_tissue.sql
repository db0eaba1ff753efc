-- uses: build_gene_expression, clean_catalogue
WITH triples AS (
    SELECT DISTINCT sample_id, coalesce(nullif(upper(trim(tissue, ' ')), ''), 'UNKNOWN') AS tissue, condition
    FROM clean_catalogue
), changes AS (
    SELECT tissue, gene_id, count(*) FILTER (condition = 'TUMOR') AS n_tumor_samples,
           count(*) FILTER (condition = 'NORMAL') AS n_normal_samples,
           avg(log2_tpm_plus1) FILTER (condition = 'TUMOR')
               - avg(log2_tpm_plus1) FILTER (condition = 'NORMAL') AS log2_fold_change
    FROM build_gene_expression JOIN triples USING (sample_id) GROUP BY ALL
)
SELECT *, CASE WHEN abs(log2_fold_change) <= 0.5 THEN 'UNCHANGED'
               WHEN log2_fold_change > 0 THEN 'UP' ELSE 'DOWN' END AS direction,
       row_number() OVER (PARTITION BY tissue ORDER BY round(abs(log2_fold_change), 6) DESC, gene_id)
           AS rank_in_tissue
FROM changes WHERE abs(log2_fold_change) > 0.1
