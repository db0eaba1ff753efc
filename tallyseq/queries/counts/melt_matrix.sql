-- uses: matrix_cells
SELECT * FROM matrix_cells WHERE isfinite(raw_count) AND raw_count >= 0
