-- The signature table rebuilt from $history after run $run_no.
-- uses: clean_catalogue, staging_after_run(history = $history, run_no = $run_no) as staged
-- uses: ranked_signatures(staged = staged, labels = clean_catalogue) as ranked
SELECT $run_no AS run_no, * FROM ranked
