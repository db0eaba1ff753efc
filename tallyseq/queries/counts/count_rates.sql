-- The usable long counts with their reads per base pair. Each sample is a library.
-- uses: usable_counts
SELECT sample_id, usable_counts.gene_id, raw_count, counted_at AS loaded_at, sample_id AS library,
       raw_count / CASE WHEN isfinite(gene_length) AND gene_length > 0 THEN gene_length ELSE 2500 END AS rate
FROM usable_counts LEFT JOIN gene_annotation known ON known.gene_id = upper(trim(usable_counts.gene_id, ' '))
