-- uses: clean_catalogue, count_rates, library_tpm(counts = count_rates) as normalized
-- uses: staged_rows(loads = normalized) as staged
-- uses: ranked_signatures(staged = staged, labels = clean_catalogue) as ranked
SELECT ranked.*, gene_symbol FROM ranked LEFT JOIN gene_annotation USING (gene_id)
