WITH checked AS (
    SELECT *, tpm <= max(tpm) OVER (PARTITION BY load_id, sample_id ORDER BY raw_count
                                    GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS violates
    FROM expression_loads
    WHERE sample_id IS NOT NULL AND isfinite(tpm) AND isfinite(raw_count) AND least(tpm, raw_count) >= 0
)
SELECT load_id, sample_id, count(*) AS n_checked, count(*) FILTER (violates) AS n_violations,
       min(raw_count) FILTER (violates) AS lowest_violating_count
FROM checked GROUP BY ALL
