-- uses: identified_counts
WITH biotypes AS (
    SELECT sample_id, coalesce(gene_biotype, 'unknown') AS gene_biotype, sum(raw_count) AS total_counts,
           count(DISTINCT gene_id) FILTER (raw_count > 0) AS n_detected
    FROM identified_counts LEFT JOIN gene_annotation USING (gene_id) GROUP BY 1, 2
)
SELECT *, coalesce(total_counts / nullif(sum(total_counts) OVER (PARTITION BY sample_id), 0), 0) AS read_share
FROM biotypes
