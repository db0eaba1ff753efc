-- uses: staging_history
SELECT * EXCLUDE (run_no) FROM staging_history WHERE run_no = 3
