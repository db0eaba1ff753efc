-- uses: detected_genes
WITH chances AS (
    SELECT sample_id, unnest([0.1, 0.25, 0.5, 0.75]::DOUBLE[]) AS depth_fraction, reads FROM detected_genes
)
SELECT sample_id, depth_fraction, count(*) - sum(pow(1 - depth_fraction, reads)) AS expected_genes,
       count(*) AS n_detected, expected_genes / n_detected AS detected_share
FROM chances GROUP BY sample_id, depth_fraction
