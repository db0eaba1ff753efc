-- The staging table $previous after incremental run $run_no over $loads.
-- uses: rows_above_watermark(loads = $loads, previous = $previous, run_no = $run_no) as above
-- uses: staged_rows(loads = above) as taken
SELECT *, $run_no AS staged_in_run FROM taken
UNION ALL BY NAME
SELECT * FROM $previous ANTI JOIN taken USING (gene_id, sample_id)
