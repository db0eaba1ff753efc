-- uses: detected_genes
SELECT sample_id, count(*) AS n_genes,
       CASE WHEN count(DISTINCT gene_length) > 1 THEN regr_slope(ln(reads), ln(gene_length)) END AS slope,
       CASE WHEN count(*) >= 3 AND count(DISTINCT gene_length) > 1 AND count(DISTINCT reads) > 1
            THEN corr(ln(reads), ln(gene_length)) END AS correlation
FROM detected_genes JOIN gene_annotation USING (gene_id)
WHERE isfinite(gene_length) AND gene_length > 0 GROUP BY sample_id
