-- uses: staging_history
-- uses: signatures_after_run(history = staging_history, run_no = 1) as first_table
-- uses: signatures_after_run(history = staging_history, run_no = 2) as second_table
-- uses: signatures_after_run(history = staging_history, run_no = 3) as third_table
WITH rebuilt AS (
    FROM first_table UNION ALL FROM second_table UNION ALL FROM third_table
), previous AS (
    SELECT run_no + 1 AS run_no, gene_id, direction AS was, rank_by_change AS previous_rank
    FROM rebuilt WHERE rebuilt.run_no < 3
)
SELECT run_no, gene_id, log2_fold_change, direction, rank_by_change, previous_rank,
       CASE WHEN was IS NULL THEN 'ENTERED' WHEN direction IS NULL THEN 'LEFT'
            WHEN direction <> was THEN 'REDIRECTED' ELSE 'KEPT' END AS movement
FROM rebuilt FULL JOIN previous USING (run_no, gene_id)
