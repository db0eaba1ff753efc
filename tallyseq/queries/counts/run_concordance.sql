-- uses: run_counts
WITH paired AS (
    SELECT sample_id, run_id, log2(1 + raw_count) AS x,
           avg(log2(1 + raw_count)) OVER (
               PARTITION BY sample_id, gene_id
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS y
    FROM run_counts
), compared AS (
    SELECT sample_id, run_id, count(*) OVER (PARTITION BY sample_id) AS n_runs, count(y) AS n_genes,
           sqrt(avg((x - y) * (x - y))) AS rms,
           CASE WHEN count(y) >= 3 AND count(DISTINCT x) FILTER (y IS NOT NULL) > 1 AND max(y) - min(y) > 1e-12
                THEN corr(x, y) END AS correlation
    FROM paired GROUP BY sample_id, run_id
)
SELECT sample_id, run_id, n_runs, n_genes, CASE WHEN rms < 1e-6 THEN 0 ELSE rms END AS rms_difference, correlation
FROM compared WHERE n_runs >= 2
