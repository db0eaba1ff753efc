-- The rows of $counts, which have a library and a rate, with their TPM and their library's verdict.
-- uses: library_verdicts(counts = $counts) as verdicts
SELECT counted.* EXCLUDE (library, rate),
       coalesce(rate / nullif(sum(rate) OVER (PARTITION BY library), 0) * 1e6, 0) AS tpm,
       log2(tpm + 1) AS log2_tpm_plus1, qc_pass, qc_fail_reason
FROM $counts counted JOIN verdicts USING (library)
