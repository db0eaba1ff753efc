-- The range of absolute log2 fold change that each bucket covers, its upper end excluded.
SELECT * FROM (VALUES ('STRONG (≥4x)', 2, 'inf'::DOUBLE), ('MODERATE (≥2x)', 1, 2), ('WEAK (<2x)', 0, 1))
    buckets(fc_bucket, lowest_change, change_limit)
