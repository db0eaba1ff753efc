-- The usable counts that name a gene, with both ids cleaned.
-- uses: usable_counts
SELECT * REPLACE (upper(trim(gene_id, ' ')) AS gene_id, upper(trim(sample_id, ' ')) AS sample_id)
FROM usable_counts WHERE gene_id IS NOT NULL
