-- The parabola is the straight-line fit plus the fit to the part of x² that no straight line explains.
-- uses: gene_stats
WITH genes AS (
    SELECT gene_id, log2(mean_tpm) AS x, log2(std_tpm / mean_tpm) AS y
    FROM gene_stats WHERE n_samples >= 3 AND mean_tpm > 0 AND std_tpm > mean_tpm * 1e-6
), straight AS (
    SELECT *, regr_intercept(y, x) OVER () + regr_slope(y, x) OVER () * x AS line,
           x * x - regr_intercept(x * x, x) OVER () - regr_slope(x * x, x) OVER () * x AS bend
    FROM genes
), fitted AS (
    SELECT *, line + regr_slope(y, bend) OVER () * bend AS fit FROM straight
)
SELECT gene_id, x AS log2_mean, y AS log2_cv, pow(2, fit) AS expected_cv, pow(2, y) / expected_cv AS cv_ratio,
       cv_ratio >= 2 AS is_highly_variable
FROM fitted WHERE (SELECT count(DISTINCT x) FROM genes) >= 3
