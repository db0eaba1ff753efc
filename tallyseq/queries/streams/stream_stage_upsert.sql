-- Once caught up, the stream agrees with a full load.
-- uses: stage_expression
SELECT * FROM stage_expression
