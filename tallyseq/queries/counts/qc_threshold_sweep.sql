-- uses: sample_qc
WITH sizes AS (
    SELECT unnest([250000, 500000, 1000000]) AS min_library_size
), breadths AS (
    SELECT *, unnest([100, 2500, 5000]) AS min_detected FROM sizes
), limits AS (
    SELECT *, unnest([10, 30, 50]) AS max_mito_percent FROM breadths
)
SELECT min_library_size, min_detected, max_mito_percent, count(sample_id) AS n_passed,
       count(*) FILTER (NOT qc_pass) AS n_gained,
       (SELECT count(*) FROM sample_qc WHERE qc_pass) - count(*) FILTER (qc_pass) AS n_lost
FROM limits LEFT JOIN sample_qc ON total_counts >= min_library_size AND detected_genes >= min_detected
                               AND mito_fraction <= max_mito_percent / 100
GROUP BY min_library_size, min_detected, max_mito_percent
