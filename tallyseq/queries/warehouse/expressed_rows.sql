-- The passing rows of $staged with the traits of their gene, unless it is mostly silent.
SELECT gene_id, sample_id, raw_count, tpm, log2_tpm_plus1, avg(tpm) OVER gene AS gene_mean,
       stddev_samp(tpm) OVER gene / avg(tpm) OVER gene AS coeff_of_variation,
       avg((tpm = 0)::DOUBLE) OVER gene AS pct_zero_samples
FROM $staged WHERE qc_pass
WINDOW gene AS (PARTITION BY gene_id) QUALIFY pct_zero_samples < 0.8::DOUBLE
