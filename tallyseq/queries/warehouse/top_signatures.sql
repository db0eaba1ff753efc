-- uses: build_signatures
SELECT direction, row_number() OVER (PARTITION BY direction ORDER BY rank_by_change)::INTEGER AS rank_in_direction,
       gene_id, log2_fold_change, fc_bucket, expression_class, rank_by_change,
       gene_symbol, gene_biotype, chromosome
FROM build_signatures LEFT JOIN gene_annotation USING (gene_id)
WHERE direction <> 'UNCHANGED' QUALIFY rank_in_direction <= 25
