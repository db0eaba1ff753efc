-- uses: sample_sides, staging_funnel(member = sample_id) as funnel
SELECT sample_id, coalesce(n_delivered, 0) AS n_delivered, coalesce(n_staged, 0) AS n_staged,
       coalesce(n_passing, 0) AS n_passing,
       CASE WHEN funnel.n_delivered IS NULL THEN 'NO_EXPRESSION' WHEN n_staged = 0 THEN 'NO_VALID_ROWS'
            WHEN n_passing = 0 THEN 'FAILED_QC' WHEN is_tumor IS NULL THEN 'NO_METADATA'
            WHEN is_tumor <> is_normal THEN 'USED' WHEN is_tumor THEN 'BOTH_CONDITIONS'
            ELSE 'UNKNOWN_CONDITION' END AS status
FROM funnel FULL JOIN sample_sides USING (sample_id)
