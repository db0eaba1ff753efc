-- uses: infer_condition, sample_sides
WITH counted AS (
    SELECT CASE WHEN is_tumor IS NULL THEN 'MISSING' WHEN is_tumor AND is_normal THEN 'BOTH'
                WHEN is_tumor THEN 'TUMOR' WHEN is_normal THEN 'NORMAL' ELSE 'UNKNOWN' END AS curated_condition,
           condition AS inferred_condition,
           count(*) AS n_listings, count(DISTINCT upper(inferred.sample_id)) AS n_samples
    FROM infer_condition inferred LEFT JOIN sample_sides ON sample_sides.sample_id = upper(inferred.sample_id)
    GROUP BY ALL
)
SELECT *, n_listings / sum(n_listings) OVER (PARTITION BY curated_condition) AS listing_share FROM counted
