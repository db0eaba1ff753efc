-- The inferred conditions under upper-case sample ids.
-- uses: infer_condition
SELECT upper(sample_id) AS sample_id, condition FROM infer_condition
