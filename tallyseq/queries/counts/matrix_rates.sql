-- The usable matrix cells with their reads per base pair. Each sample is a library, and all form one load.
-- uses: melt_matrix
SELECT sample_id, gene_id, raw_count, NULL::TIMESTAMP AS loaded_at, sample_id AS library,
       raw_count / 2500 AS rate
FROM melt_matrix
