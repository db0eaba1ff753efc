-- The delivered rows with the first scheduled run that sees them, and whether staging would accept them.
SELECT *, CASE WHEN arrived_at < TIMESTAMP '2025-03-01' THEN 1
               WHEN arrived_at < TIMESTAMP '2025-05-01' THEN 2 ELSE 3 END AS run_no,
       gene_id IS NOT NULL AND sample_id IS NOT NULL AND isfinite(tpm) AND isfinite(raw_count)
           AND least(tpm, raw_count) >= 0 AS is_valid
FROM expression_loads
