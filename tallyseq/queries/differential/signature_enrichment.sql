-- uses: condition_means, build_signatures
WITH universe AS (
    SELECT gene_id FROM condition_means GROUP BY 1 HAVING count(mean_log2tpm) = 2
), members AS (
    SELECT direction AS moved, unnest(['BIOTYPE', 'CHROMOSOME']) AS category_kind,
           unnest([coalesce(gene_biotype, 'UNKNOWN'), coalesce(chromosome, 'UNKNOWN')]) AS category
    FROM universe LEFT JOIN gene_annotation USING (gene_id) LEFT JOIN build_signatures USING (gene_id)
), categories AS (
    SELECT direction, category_kind, category, count(*) AS n_genes, count(*) FILTER (moved = direction) AS n_hits
    FROM (SELECT *, unnest(['UP', 'DOWN']) AS direction FROM members) GROUP BY ALL
), totals AS (
    SELECT *, (sum(n_genes) OVER kind)::BIGINT AS genes, (sum(n_hits) OVER kind)::BIGINT AS hits
    FROM categories WINDOW kind AS (PARTITION BY direction, category_kind)
), terms AS (
    SELECT *, unnest(generate_series(n_hits, least(n_genes, hits))) AS k FROM totals WHERE hits > 0
)
SELECT direction, category_kind, category, n_genes, n_hits, (n_hits / n_genes) / (hits / genes) AS fold_enrichment,
       greatest(1e-300, least(1, sum(exp(
           lgamma(hits + 1) + lgamma(genes - hits + 1) + lgamma(n_genes + 1) + lgamma(genes - n_genes + 1)
           - lgamma(genes + 1) - lgamma(k + 1) - lgamma(hits - k + 1) - lgamma(n_genes - k + 1)
           - lgamma(genes - hits - n_genes + k + 1))))) AS p_value
FROM terms GROUP BY direction, category_kind, category, n_genes, n_hits, genes, hits
