-- uses: stage_expression
SELECT gene_id, count(*) AS n_samples, avg(tpm) AS mean_tpm, stddev_samp(tpm) AS std_tpm,
       avg(log2_tpm_plus1) AS mean_log2tpm, count(*) FILTER (tpm = 0) AS n_zero_samples
FROM stage_expression WHERE qc_pass GROUP BY ALL
