-- uses: detected_genes
WITH ratios AS (
    SELECT *, reads / exp(avg(ln(reads)) OVER (PARTITION BY gene_id)) AS ratio FROM detected_genes
)
SELECT sample_id, count(*) AS n_genes, sum(reads) AS total_counts, median(ratio) AS size_factor
FROM ratios GROUP BY ALL
