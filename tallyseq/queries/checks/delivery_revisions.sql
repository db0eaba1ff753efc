-- uses: scheduled_loads
WITH versions AS (
    SELECT upper(trim(sample_id, ' ')) AS sample, upper(trim(gene_id, ' ')) AS gene, loaded_at, tpm, qc_pass
    FROM scheduled_loads WHERE is_valid AND loaded_at IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY sample, gene, loaded_at
        ORDER BY tpm DESC, raw_count DESC, CASE WHEN isfinite(log2_tpm_plus1) THEN log2_tpm_plus1 END DESC NULLS LAST,
                 qc_pass DESC NULLS LAST)
), paired AS (
    SELECT *, lag(tpm) OVER history AS old_tpm, lag(qc_pass) OVER history AS old_pass
    FROM versions WINDOW history AS (PARTITION BY sample, gene ORDER BY loaded_at)
    QUALIFY loaded_at > min(loaded_at) OVER (PARTITION BY sample)
)
SELECT sample AS sample_id, loaded_at, count(*) AS n_genes, count(*) - count(old_tpm) AS n_added,
       count(*) FILTER (tpm <> old_tpm) AS n_changed,
       count(old_tpm) FILTER (qc_pass IS DISTINCT FROM old_pass) AS n_rejudged,
       max(abs(log2((tpm + 1) / (old_tpm + 1)))) AS largest_shift
FROM paired GROUP BY ALL
