-- The range of mean TPM that each expression class covers, its upper end excluded.
SELECT * FROM (VALUES ('HIGH', 100, 'inf'::DOUBLE), ('MEDIUM', 10, 100), ('LOW', 1, 10), ('VERY_LOW', 0, 1))
    classes(expression_class, lowest_mean, mean_limit)
