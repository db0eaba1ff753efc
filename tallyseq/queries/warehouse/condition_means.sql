-- uses: stage_expression, clean_catalogue
-- uses: means_by_condition(staged = stage_expression, labels = clean_catalogue) as means
SELECT * FROM means
