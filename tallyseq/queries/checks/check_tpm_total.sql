SELECT load_id, sample_id, count(*) AS n_rows, coalesce(sum(tpm) FILTER (isfinite(tpm)), 0) AS total_tpm,
       CASE WHEN total_tpm = 0 THEN 'ZERO' WHEN total_tpm <= 999999 THEN 'TOO_LOW'
            WHEN total_tpm >= 1000001 THEN 'TOO_HIGH' ELSE 'OK' END AS status
FROM expression_loads WHERE sample_id IS NOT NULL GROUP BY load_id, sample_id
