-- uses: count_rates, library_tpm(counts = count_rates) as normalized
SELECT * EXCLUDE (loaded_at) FROM normalized
