-- uses: stage_expression, clean_catalogue
-- uses: ranked_signatures(staged = stage_expression, labels = clean_catalogue) as ranked
SELECT * FROM ranked
