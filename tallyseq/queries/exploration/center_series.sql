-- uses: log_values, clean_catalogue
WITH placed AS (
    SELECT gene_id, sample_id, coalesce(first_series, 'UNKNOWN') AS series_id, value
    FROM log_values
    LEFT JOIN (SELECT sample_id, min(geo_accession) AS first_series FROM clean_catalogue GROUP BY 1) USING (sample_id)
), shifted AS (
    SELECT *, value - avg(value) OVER (PARTITION BY gene_id, series_id)
                    + avg(value) OVER (PARTITION BY gene_id) AS adjusted
    FROM placed
)
SELECT gene_id, sample_id, series_id, CASE WHEN abs(adjusted) < 1e-6 THEN 0 ELSE adjusted END AS adjusted_log2
FROM shifted
