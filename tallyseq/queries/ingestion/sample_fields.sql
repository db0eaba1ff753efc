-- Every field of every sample line, with the line's key and which occurrence of that key it is.
WITH keyed AS (
    SELECT *, string_split(line_text, chr(9)) AS fields, trim(substr(fields[1], 2), ' ') AS meta_key
    FROM series_lines WHERE starts_with(line_text, '!Sample_')
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY file_name, meta_key ORDER BY line_no)::INTEGER AS occurrence
    FROM keyed
)
SELECT file_name, series_id, meta_key, occurrence,
       generate_subscripts(fields[2:], 1)::INTEGER AS sample_position, trim(unnest(fields[2:]), '" ') AS field
FROM numbered
