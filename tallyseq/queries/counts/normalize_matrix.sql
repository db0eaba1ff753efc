-- uses: matrix_rates, library_tpm(counts = matrix_rates) as normalized
SELECT * EXCLUDE (loaded_at) FROM normalized
