-- uses: listed_samples, parse_metadata
WITH texts AS (
    SELECT file_name, sample_id, lower(sample_id) AS text FROM listed_samples
    UNION ALL
    SELECT file_name, sample_id, lower(meta_value) FROM parse_metadata
)
SELECT file_name, sample_id,
       CASE WHEN bool_or(regexp_matches(text, 'tumor|cancer|pdac|malignant')) THEN 'TUMOR'
            WHEN bool_or(regexp_matches(text, 'normal|adjacent|healthy')) THEN 'NORMAL'
            ELSE 'UNKNOWN' END AS condition
FROM texts GROUP BY ALL
