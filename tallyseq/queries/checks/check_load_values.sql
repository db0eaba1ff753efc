WITH graded AS (
    SELECT *, coalesce(isfinite(raw_count) AND raw_count >= 0, false) AS good_count,
           coalesce(isfinite(tpm) AND tpm >= 0, false) AS good_tpm,
           coalesce(isfinite(log2_tpm_plus1) AND log2_tpm_plus1 >= 0, false) AS good_log,
           coalesce(trim(qc_fail_reason, ' '), '') <> '' AS has_reason
    FROM expression_loads
), checked AS (
    SELECT load_id,
           unnest(['NULL_ID', 'BAD_COUNT', 'BAD_TPM', 'BAD_LOG', 'LOG_MISMATCH', 'NO_VERDICT', 'VERDICT_MISMATCH'])
               AS check_name,
           unnest([gene_id IS NULL OR sample_id IS NULL, NOT good_count, NOT good_tpm, NOT good_log,
                   CASE WHEN good_tpm AND good_log THEN abs(log2_tpm_plus1 - log2(tpm + 1)) > 1e-6 END,
                   qc_pass IS NULL, (qc_pass AND has_reason) OR (NOT qc_pass AND NOT has_reason)]) AS fails
    FROM graded
)
SELECT load_id, check_name, count(*) AS n_checked, count(*) FILTER (fails) AS n_violations
FROM checked GROUP BY ALL
