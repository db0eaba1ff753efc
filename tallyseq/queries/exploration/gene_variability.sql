-- uses: build_gene_expression
WITH genes AS (
    SELECT expression_class, gene_id, max(coeff_of_variation) AS coeff_of_variation, count(*) AS n_samples
    FROM build_gene_expression WHERE NOT is_mitochondrial AND coeff_of_variation IS NOT NULL GROUP BY ALL
), lists AS (
    SELECT *, 'VARIABLE' AS list_name,
           row_number() OVER (PARTITION BY expression_class ORDER BY round(coeff_of_variation, 6) DESC, gene_id)
               AS place
    FROM genes
    UNION ALL
    SELECT *, 'STABLE',
           row_number() OVER (PARTITION BY expression_class ORDER BY round(coeff_of_variation, 6), gene_id)
    FROM genes
)
SELECT expression_class, list_name, place::INTEGER AS list_rank, gene_id, coeff_of_variation, n_samples
FROM lists WHERE place <= 20
