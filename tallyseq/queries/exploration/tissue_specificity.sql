-- uses: log_values, factor_levels
WITH tissues AS (
    SELECT gene_id, level AS tissue, greatest(avg(value), 0) AS mean
    FROM log_values JOIN factor_levels USING (sample_id) WHERE factor = 'TISSUE' GROUP BY ALL HAVING count(*) >= 3
), compared AS (
    SELECT *, max(mean) OVER (PARTITION BY gene_id) AS highest FROM tissues
)
SELECT gene_id, count(*) AS n_tissues, first(tissue ORDER BY round(mean, 6) DESC, tissue) AS top_tissue,
       sum(1 - mean / highest) / (n_tissues - 1) AS tau
FROM compared WHERE highest > 0 GROUP BY gene_id HAVING n_tissues > 1
