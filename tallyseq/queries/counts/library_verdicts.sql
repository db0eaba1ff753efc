-- The quality metrics and verdict of each library of $counts.
WITH metrics AS (
    SELECT library, sum(raw_count) AS total_counts, count(*) FILTER (raw_count > 0) AS detected_genes,
           coalesce(sum(raw_count) FILTER (gene_id ILIKE 'MT-%'), 0) AS mito_counts,
           mito_counts / greatest(total_counts, 1) AS mito_fraction,
           log2(greatest(total_counts, 1)) AS library_size_log2
    FROM $counts GROUP BY library
)
SELECT *, total_counts >= 500000 AND detected_genes >= 5000 AND mito_fraction <= 0.30 AS qc_pass,
       concat_ws(' | ', CASE WHEN total_counts < 500000 THEN 'LOW_LIBRARY_SIZE' END,
                        CASE WHEN detected_genes < 5000 THEN 'FEW_GENES_DETECTED' END,
                        CASE WHEN mito_fraction > 0.30 THEN 'HIGH_MITO_FRACTION' END) AS qc_fail_reason
FROM metrics
