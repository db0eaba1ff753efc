-- The staging table as it stands after each of the three scheduled runs.
-- uses: scheduled_loads, no_staged_rows
-- uses: upserted_rows(loads = scheduled_loads, previous = no_staged_rows, run_no = 1) as after_first
-- uses: upserted_rows(loads = scheduled_loads, previous = after_first, run_no = 2) as after_second
-- uses: upserted_rows(loads = scheduled_loads, previous = after_second, run_no = 3) as after_third
SELECT 1 AS run_no, * FROM after_first
UNION ALL SELECT 2, * FROM after_second
UNION ALL SELECT 3, * FROM after_third
