-- How many rows were delivered, staged and passed for each cleaned value of the id column $member.
-- uses: stage_expression
WITH delivered AS (
    SELECT upper(trim($member, ' ')) AS $member, count(*) AS n_delivered
    FROM expression_loads WHERE $member IS NOT NULL GROUP BY 1
), kept AS (
    SELECT $member, count(*) AS n_staged, count(*) FILTER (qc_pass) AS n_passing FROM stage_expression GROUP BY 1
)
SELECT $member, n_delivered, coalesce(n_staged, 0) AS n_staged, coalesce(n_passing, 0) AS n_passing
FROM delivered LEFT JOIN kept USING ($member)
