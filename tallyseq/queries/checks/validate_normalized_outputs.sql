-- uses: normalize_matrix, matrix_rates, library_verdicts(counts = matrix_rates) as verdicts
WITH samples AS (
    SELECT sample_id, sum(raw_count) AS reads, sum(tpm) AS total FROM normalize_matrix GROUP BY ALL
), ordered AS (
    SELECT tpm <= max(tpm) OVER (PARTITION BY sample_id ORDER BY raw_count
                                 GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS violates
    FROM normalize_matrix
)
SELECT 'TPM_TOTAL' AS check_name, count(*) AS n_checked, count(*) FILTER (abs(total - 1e6) >= 1) AS n_violations
FROM samples WHERE reads > 0
UNION ALL SELECT 'TPM_ORDER', count(*), count(*) FILTER (violates) FROM ordered
UNION ALL SELECT 'LOG_NON_NEGATIVE', count(*), count(*) FILTER (log2_tpm_plus1 < 0) FROM normalize_matrix
UNION ALL SELECT 'MITO_RANGE', count(*), count(*) FILTER (mito_fraction NOT BETWEEN 0 AND 1) FROM verdicts
UNION ALL SELECT 'QC_COMPLETE', count(*), count(*) FILTER (sample_id IS NULL OR library IS NULL)
FROM samples FULL JOIN verdicts ON sample_id = library
