WITH ids AS (
    SELECT 'read_counts' AS table_name, gene_id AS one, sample_id AS other FROM read_counts
    UNION ALL SELECT 'expression_loads', gene_id, sample_id FROM expression_loads
    UNION ALL SELECT 'count_matrix', gene_id, '' FROM count_matrix
    UNION ALL SELECT 'sample_metadata', sample_id, '' FROM sample_metadata
), forms AS (
    SELECT 'RAW' AS id_form, * FROM ids
    UNION ALL SELECT 'CLEANED', table_name, upper(trim(one, ' ')), upper(trim(other, ' ')) FROM ids
), keys AS (
    SELECT *, one IS NOT NULL AND other IS NOT NULL AS complete, count(*) AS n FROM forms GROUP BY ALL
), reports AS (
    SELECT table_name, unnest(['RAW', 'CLEANED']) AS id_form
    FROM unnest(['read_counts', 'expression_loads', 'count_matrix', 'sample_metadata']) inputs(table_name)
)
SELECT table_name, id_form, coalesce(sum(n), 0)::BIGINT AS n_rows,
       coalesce(sum(n) FILTER (NOT complete), 0)::BIGINT AS n_null_keys, count(*) FILTER (complete) AS n_keys,
       count(*) FILTER (complete AND n > 1) AS n_repeated_keys, coalesce(max(n) FILTER (complete), 0) AS max_repeats
FROM reports LEFT JOIN keys USING (table_name, id_form) GROUP BY ALL
