-- uses: log_values
WITH RECURSIVE steps AS (
    SELECT gene_id, value, count(*) OVER (PARTITION BY gene_id) AS n_values, 0 AS step FROM log_values
    UNION ALL
    SELECT gene_id, value, n_values, step + 1
    FROM (SELECT *, min(value) OVER gene < max(value) OVER gene
                    AND abs(value - avg(value) OVER gene) > 3 * stddev_samp(value) OVER gene AS is_out
          FROM steps WINDOW gene AS (PARTITION BY gene_id))
    QUALIFY bool_or(is_out) OVER (PARTITION BY gene_id) AND NOT is_out
)
SELECT gene_id, n_values, count(*) AS n_kept, step AS n_rounds,
       avg(value) AS clipped_mean, stddev_samp(value) AS clipped_std
FROM steps GROUP BY gene_id, n_values, step QUALIFY step = max(step) OVER (PARTITION BY gene_id)
