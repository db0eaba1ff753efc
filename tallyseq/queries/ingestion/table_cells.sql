-- The sample cells of accepted data lines, as text and as numbers.
-- uses: table_data_lines
WITH cells AS (
    SELECT file_name, line_no, generate_subscripts(fields, 1)::INTEGER AS column_no, fields[1] AS gene_id,
           unnest(header) AS sample_id, unnest(fields) AS field
    FROM table_data_lines WHERE len(fields) = len(header)
)
SELECT *, CASE WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE)) THEN try_cast(field AS DOUBLE) END AS raw_count
FROM cells WHERE column_no > 1 AND starts_with(sample_id, 'GSM')
