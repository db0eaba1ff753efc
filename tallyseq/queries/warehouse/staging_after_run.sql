-- The staging table of $history after run $run_no.
SELECT * FROM $history WHERE run_no = $run_no
