-- uses: sample_qc, clean_catalogue
WITH listings AS (
    SELECT DISTINCT sample_id, geo_accession FROM clean_catalogue WHERE geo_accession IS NOT NULL
), grouped AS (
    SELECT CASE WHEN geo_accession IS NULL THEN 'UNLISTED' ELSE 'SERIES' END AS grouping_level,
           coalesce(geo_accession, '') AS series_id, qc_pass, qc_fail_reason
    FROM sample_qc LEFT JOIN listings ON listings.sample_id = upper(trim(sample_qc.sample_id, ' '))
    UNION ALL SELECT 'ALL', '', qc_pass, qc_fail_reason FROM sample_qc
    UNION ALL SELECT 'ALL', '', NULL, NULL
)
SELECT grouping_level, series_id, count(qc_pass) AS n_samples, count(*) FILTER (qc_pass) AS n_passed,
       100 * n_passed / greatest(n_samples, 1) AS pct_passed,
       count(*) FILTER (qc_fail_reason LIKE '%LOW_LIBRARY_SIZE%') AS n_low_library,
       count(*) FILTER (qc_fail_reason LIKE '%FEW_GENES_DETECTED%') AS n_few_genes,
       count(*) FILTER (qc_fail_reason LIKE '%HIGH_MITO_FRACTION%') AS n_high_mito
FROM grouped GROUP BY grouping_level, series_id
