-- uses: log_values, factor_levels
WITH fitted AS (
    SELECT *, avg(value) OVER (PARTITION BY gene_id, factor, level) AS level_mean
    FROM log_values JOIN factor_levels USING (sample_id)
)
SELECT gene_id, factor, count(*) AS n_values, count(DISTINCT level) AS n_levels,
       var_pop(level_mean) / var_pop(value) AS variance_share,
       1 - sum((value - level_mean) ^ 2) / (n_values - n_levels) / var_samp(value) AS adjusted_share
FROM fitted GROUP BY gene_id, factor HAVING min(value) < max(value) AND n_levels BETWEEN 2 AND n_values - 1
