-- uses: build_gene_expression, clean_catalogue
WITH placed AS (
    SELECT coalesce(first_series, 'UNKNOWN') AS series_id, gene_id, sample_id, raw_count, tpm
    FROM build_gene_expression
    LEFT JOIN (SELECT sample_id, min(geo_accession) AS first_series FROM clean_catalogue GROUP BY 1) USING (sample_id)
)
SELECT series_id, gene_id, count(*) AS n_samples, count(tpm) AS n_measured,
       list(raw_count ORDER BY sample_id) AS raw_counts, list(tpm ORDER BY sample_id) AS tpms
FROM (SELECT DISTINCT series_id, gene_id FROM placed)
JOIN (SELECT DISTINCT series_id, sample_id FROM placed) USING (series_id)
LEFT JOIN placed USING (series_id, gene_id, sample_id)
GROUP BY ALL
