-- uses: labelled_values, clean_catalogue
WITH placed AS (
    SELECT *, value - avg(value) OVER arm AS residual, min(value) OVER arm < max(value) OVER arm AS varies
    FROM labelled_values
    JOIN (SELECT sample_id, min(geo_accession) AS series_id FROM clean_catalogue GROUP BY 1) USING (sample_id)
    WHERE value IS NOT NULL AND series_id IS NOT NULL WINDOW arm AS (PARTITION BY gene_id, series_id, is_tumor)
), studies AS (
    SELECT gene_id, avg(value) FILTER (is_tumor) - avg(value) FILTER (NOT is_tumor) AS change,
           (1 / count(*) FILTER (is_tumor) + 1 / count(*) FILTER (NOT is_tumor))
               * sum(sum(residual * residual)) OVER gene / sum(count(*) - 2) OVER gene AS variance
    FROM placed GROUP BY gene_id, series_id HAVING count(DISTINCT is_tumor) = 2
    WINDOW gene AS (PARTITION BY gene_id) QUALIFY count(*) OVER gene > 1 AND bool_or(bool_or(varies)) OVER gene
), fixed AS (
    SELECT *, sum(change / variance) OVER gene / sum(1 / variance) OVER gene AS common
    FROM studies WINDOW gene AS (PARTITION BY gene_id)
), spread AS (
    SELECT gene_id, sum((change - common) ^ 2 / variance) AS q, greatest(q - (count(*) - 1), 0) AS excess,
           excess / (sum(1 / variance) - sum(1 / variance ^ 2) / sum(1 / variance)) AS between_series_variance,
           CASE WHEN excess > 0 THEN excess / q ELSE 0 END AS heterogeneity
    FROM fixed GROUP BY gene_id
), weighted AS (
    SELECT *, 1 / (variance + between_series_variance) AS weight FROM studies JOIN spread USING (gene_id)
)
SELECT gene_id, count(*) AS n_series, sum(weight * change) / sum(weight) AS log2_fold_change,
       sqrt(1 / sum(weight)) AS std_error, between_series_variance, heterogeneity
FROM weighted GROUP BY ALL
