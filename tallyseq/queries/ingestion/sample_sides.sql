-- One row per catalogued sample, saying under which of the two conditions it is listed.
-- uses: clean_catalogue
SELECT sample_id, bool_or(condition = 'TUMOR') AS is_tumor, bool_or(condition = 'NORMAL') AS is_normal
FROM clean_catalogue GROUP BY ALL
