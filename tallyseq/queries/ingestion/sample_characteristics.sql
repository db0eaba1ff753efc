-- uses: parse_metadata
WITH traits AS (
    SELECT file_name, sample_id,
           lower(trim(regexp_extract(meta_value, '^([^:]*):', 1), ' ')) AS trait,
           lower(trim(regexp_replace(meta_value, '^[^:]*:', ''), ' ')) AS trait_value
    FROM parse_metadata WHERE starts_with(meta_key, 'Sample_characteristics')
)
SELECT trait, trait_value, count(DISTINCT sample_id) AS n_samples, count(DISTINCT file_name) AS n_files
FROM traits WHERE trait_value <> '' GROUP BY ALL
