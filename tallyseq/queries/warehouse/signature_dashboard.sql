-- uses: build_signatures
WITH counted AS (
    SELECT direction, expression_class, fc_bucket, count(*) AS n_genes,
           avg(abs(log2_fold_change)) AS mean_abs_change,
           arg_min(gene_id, rank_by_change) AS top_gene_id, min(rank_by_change) AS top_rank
    FROM build_signatures GROUP BY CUBE (direction, expression_class, fc_bucket)
)
SELECT * REPLACE (coalesce(direction, 'ALL') AS direction, coalesce(expression_class, 'ALL') AS expression_class,
                  coalesce(fc_bucket, 'ALL') AS fc_bucket)
FROM counted WHERE n_genes > 0
