-- The rows of $loads that run $run_no sees and that are stamped after everything in $previous.
WITH mark AS (SELECT max(loaded_at) AS stamp FROM $previous)
SELECT * FROM $loads
WHERE run_no <= $run_no AND ((SELECT stamp FROM mark) IS NULL OR loaded_at > (SELECT stamp FROM mark))
