-- uses: log_values
WITH paired AS (
    SELECT *, median(value) OVER (PARTITION BY gene_id) AS typical FROM log_values
), samples AS (
    SELECT sample_id, count(*) AS n_genes,
           CASE WHEN count(*) >= 3 AND min(value) < max(value) AND min(typical) < max(typical)
                THEN corr(value, typical) END AS correlation
    FROM paired GROUP BY ALL
), centred AS (
    SELECT *, median(correlation) OVER () AS centre FROM samples
)
SELECT sample_id, n_genes, correlation,
       correlation < centre - 5 * median(abs(correlation - centre)) OVER () AS is_outlier
FROM centred
