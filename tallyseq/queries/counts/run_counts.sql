-- One count per sample, run and gene.
-- uses: identified_counts
SELECT sample_id, run_id, gene_id, max(raw_count) AS raw_count FROM identified_counts GROUP BY ALL
