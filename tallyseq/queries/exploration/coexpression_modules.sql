-- uses: build_gene_expression, gene_coexpression
WITH RECURSIVE links AS (
    SELECT unnest([gene_a, gene_b]) AS via, unnest([gene_b, gene_a]) AS onward FROM gene_coexpression
), reach(gene_id, via) AS (
    SELECT DISTINCT gene_id, gene_id FROM build_gene_expression
    UNION
    SELECT gene_id, onward FROM reach JOIN links USING (via)
), genes AS (
    SELECT gene_id, min(via) AS module_id, count(*) AS module_size,
           (SELECT count(*) FROM links WHERE links.via = gene_id) AS n_links
    FROM reach GROUP BY gene_id
)
SELECT *, 1 = row_number() OVER (PARTITION BY module_id ORDER BY n_links DESC, gene_id) AS is_hub FROM genes
