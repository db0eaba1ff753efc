-- uses: normalize_counts
WITH checked AS (
    SELECT 'NORMALIZED' AS source, 0::BIGINT AS load_id, sample_id, gene_id, raw_count, tpm, qc_pass
    FROM normalize_counts
    UNION ALL
    SELECT 'DELIVERED', load_id, sample_id, gene_id, raw_count, tpm, qc_pass
    FROM expression_loads WHERE sample_id IS NOT NULL
), rated AS (
    SELECT checked.*, CASE WHEN isfinite(raw_count) AND raw_count >= 0 AND isfinite(tpm) AND tpm >= 0
        THEN raw_count / CASE WHEN isfinite(gene_length) AND gene_length > 0 THEN gene_length ELSE 2500 END END AS rate
    FROM checked LEFT JOIN gene_annotation known ON known.gene_id = upper(trim(checked.gene_id, ' '))
), witnesses AS (
    SELECT source, load_id, sample_id, rate * 1.000000001::DOUBLE AS reach,
           max(max(tpm)) OVER (PARTITION BY source, load_id, sample_id ORDER BY reach) AS highest
    FROM rated WHERE rate IS NOT NULL GROUP BY source, load_id, sample_id, reach
)
SELECT rated.source, rated.load_id, rated.sample_id, count(*) AS n_checked, count(*) - count(rate) AS n_unusable,
       count(*) FILTER (rate IS NOT NULL AND highest >= tpm) AS n_violations, n_unusable + n_violations = 0 AS is_valid,
       bool_and(qc_pass IS TRUE) AS qc_pass
FROM rated ASOF LEFT JOIN witnesses
    ON witnesses.source = rated.source AND witnesses.load_id = rated.load_id AND witnesses.sample_id = rated.sample_id
    AND rated.rate > witnesses.reach
GROUP BY rated.source, rated.load_id, rated.sample_id
