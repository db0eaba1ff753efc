-- The signature table of $staged under the conditions of $labels.
-- uses: expression_classes, change_buckets
-- uses: means_by_condition(staged = $staged, labels = $labels) as means
WITH genes AS (
    SELECT gene_id,
           max(mean_log2tpm) FILTER (condition = 'TUMOR') AS mean_log2tpm_tumor,
           max(mean_log2tpm) FILTER (condition = 'NORMAL') AS mean_log2tpm_normal,
           max(mean_tpm) FILTER (condition = 'TUMOR') AS mean_tpm_tumor,
           max(mean_tpm) FILTER (condition = 'NORMAL') AS mean_tpm_normal,
           max(n_samples) FILTER (condition = 'TUMOR') AS n_tumor_samples,
           max(n_samples) FILTER (condition = 'NORMAL') AS n_normal_samples,
           mean_log2tpm_tumor - mean_log2tpm_normal AS log2_fold_change, abs(log2_fold_change) AS size
    FROM means GROUP BY gene_id
)
SELECT genes.* EXCLUDE (size),
       CASE WHEN size <= 0.5 THEN 'UNCHANGED' WHEN log2_fold_change > 0 THEN 'UP' ELSE 'DOWN' END AS direction,
       fc_bucket, expression_class, row_number() OVER (ORDER BY round(size, 6) DESC, gene_id) AS rank_by_change
FROM genes
JOIN change_buckets ON size >= lowest_change AND size < change_limit
JOIN expression_classes ON mean_tpm_tumor >= lowest_mean AND mean_tpm_tumor < mean_limit
WHERE size > 0.1
