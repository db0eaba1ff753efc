-- Every cell of the count matrix, usable or not.
SELECT gene_id, upper(sample_id) AS sample_id, raw_count
FROM (SELECT gene_id, COLUMNS('(?i)^gsm')::DOUBLE FROM count_matrix)
UNPIVOT INCLUDE NULLS (raw_count FOR sample_id IN (COLUMNS('(?i)^gsm')))
