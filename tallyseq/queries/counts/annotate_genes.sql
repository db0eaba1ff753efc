SELECT genes.gene_id,
       coalesce(gene_symbol, CASE WHEN genes.gene_id LIKE 'ENSG%' THEN 'GENE_' || right(genes.gene_id, 5) END,
                genes.gene_id) AS gene_symbol,
       coalesce(gene_biotype, CASE WHEN genes.gene_id LIKE 'MT-%' THEN 'mitochondrial'
                                   WHEN genes.gene_id LIKE 'ENSG%' THEN 'unknown'
                                   ELSE 'protein_coding' END) AS gene_biotype,
       chromosome, known.gene_id IS NOT NULL AS is_annotated
FROM (SELECT DISTINCT upper(trim(gene_id, ' ')) AS gene_id FROM count_matrix WHERE gene_id IS NOT NULL) genes
LEFT JOIN gene_annotation known ON known.gene_id = genes.gene_id
