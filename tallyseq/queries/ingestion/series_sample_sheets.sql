-- uses: parse_metadata, infer_condition
WITH first_lines AS (
    SELECT file_name, trim(substr(split_part(line_text, chr(9), 1), 2), ' ') AS meta_key, min(line_no) AS line_no
    FROM series_lines WHERE starts_with(line_text, '!Sample_') GROUP BY ALL
), used_keys AS (
    SELECT * FROM first_lines SEMI JOIN parse_metadata USING (file_name, meta_key)
), chosen AS (
    SELECT file_name, sample_id, meta_key, last(meta_value ORDER BY occurrence, sample_position) AS meta_value
    FROM parse_metadata GROUP BY ALL
)
SELECT file_name, sample_id,
       coalesce(list(meta_key ORDER BY line_no) FILTER (line_no IS NOT NULL), []) AS meta_keys,
       coalesce(list(meta_value ORDER BY line_no) FILTER (line_no IS NOT NULL), []) AS meta_values, condition
FROM infer_condition LEFT JOIN used_keys USING (file_name) LEFT JOIN chosen USING (file_name, sample_id, meta_key)
GROUP BY ALL
