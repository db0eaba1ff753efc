-- uses: run_counts
WITH merged AS (
    SELECT sample_id, gene_id, count(*) AS n_runs, sum(raw_count) AS raw_count FROM run_counts GROUP BY ALL
)
SELECT *, coalesce(raw_count / nullif(sum(raw_count) OVER (PARTITION BY sample_id), 0) * 1e6, 0) AS cpm
FROM merged
