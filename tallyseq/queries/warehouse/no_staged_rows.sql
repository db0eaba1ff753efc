-- The staging table before its first run.
-- uses: stage_expression
SELECT *, 0 AS staged_in_run FROM stage_expression WHERE false
