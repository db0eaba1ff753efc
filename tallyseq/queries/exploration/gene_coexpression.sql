-- By brute force over all pairs, which only small tables allow.
-- uses: log_values
SELECT a.gene_id AS gene_a, b.gene_id AS gene_b, count(*) AS n_samples, corr(a.value, b.value) AS correlation
FROM log_values a JOIN log_values b ON a.sample_id = b.sample_id AND a.gene_id < b.gene_id
GROUP BY ALL
HAVING n_samples >= 20 AND min(a.value) < max(a.value) AND min(b.value) < max(b.value) AND abs(correlation) >= 0.8
