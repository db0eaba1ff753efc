-- The valid rows of $loads, cleaned and reduced to the winning one per gene and sample.
WITH cleaned AS (
    SELECT upper(trim(gene_id, ' ')) AS gene_id, upper(trim(sample_id, ' ')) AS sample_id, raw_count, tpm,
           CASE WHEN isfinite(log2_tpm_plus1) THEN log2_tpm_plus1 END AS log2_tpm_plus1, qc_pass,
           nullif(trim(qc_fail_reason, ' '), '') AS qc_fail_reason, loaded_at
    FROM $loads
    WHERE isfinite(tpm) AND isfinite(raw_count) AND least(tpm, raw_count) >= 0
)
SELECT * FROM cleaned WHERE gene_id IS NOT NULL AND sample_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY gene_id, sample_id
    ORDER BY loaded_at DESC NULLS LAST, tpm DESC, raw_count DESC, log2_tpm_plus1 DESC NULLS LAST,
             qc_pass DESC NULLS LAST, qc_fail_reason DESC NULLS LAST)
