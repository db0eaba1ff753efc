-- The mean expression of the genes of $staged under each condition that $labels gives their samples.
-- uses: expressed_rows(staged = $staged) as expressed
SELECT gene_id, condition, avg(log2_tpm_plus1) AS mean_log2tpm, avg(tpm) AS mean_tpm, count(*) AS n_samples
FROM expressed JOIN (SELECT DISTINCT sample_id, condition FROM $labels) USING (sample_id)
WHERE condition <> 'UNKNOWN' GROUP BY ALL
