-- uses: build_gene_expression, build_signatures, clean_catalogue
WITH triples AS (
    SELECT DISTINCT sample_id, geo_accession, condition FROM clean_catalogue WHERE geo_accession IS NOT NULL
), changes AS (
    SELECT gene_id, geo_accession, avg(log2_tpm_plus1) FILTER (condition = 'TUMOR')
                                   - avg(log2_tpm_plus1) FILTER (condition = 'NORMAL') AS change
    FROM build_gene_expression JOIN triples USING (sample_id) GROUP BY ALL
)
SELECT gene_id, log2_fold_change, count(change) AS n_series,
       count(*) FILTER (change * sign(log2_fold_change) > 0.1) AS n_agreeing,
       count(*) FILTER (change * sign(log2_fold_change) < -0.1) AS n_opposing, median(change) AS median_change
FROM build_signatures LEFT JOIN changes USING (gene_id) GROUP BY gene_id, log2_fold_change
