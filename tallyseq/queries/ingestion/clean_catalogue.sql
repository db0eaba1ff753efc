-- The catalogue rows that have a sample, with its id cleaned and its condition standardised.
SELECT * REPLACE (
    upper(trim(sample_id, ' ')) AS sample_id,
    CASE WHEN upper(trim(condition, ' ')) IN ('TUMOR', 'CANCER', 'PDAC') THEN 'TUMOR'
         WHEN upper(trim(condition, ' ')) IN ('NORMAL', 'ADJACENT', 'HEALTHY') THEN 'NORMAL'
         ELSE 'UNKNOWN' END AS condition)
FROM sample_metadata WHERE sample_id IS NOT NULL
