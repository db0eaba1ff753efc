-- The usable cells of the series files. Each sample of each file is a library, loaded when it was fetched.
-- uses: parse_expression
SELECT sample_id, gene_id, raw_count, loaded_at, [file_name, sample_id] AS library, raw_count / 2500 AS rate
FROM parse_expression
JOIN (SELECT file_name, max(fetched_at) AS loaded_at FROM series_lines GROUP BY ALL) USING (file_name)
WHERE raw_count >= 0
