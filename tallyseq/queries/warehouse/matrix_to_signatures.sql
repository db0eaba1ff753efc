-- uses: clean_catalogue, matrix_rates, library_tpm(counts = matrix_rates) as normalized
-- uses: staged_rows(loads = normalized) as staged
-- uses: ranked_signatures(staged = staged, labels = clean_catalogue) as ranked
SELECT * FROM ranked
