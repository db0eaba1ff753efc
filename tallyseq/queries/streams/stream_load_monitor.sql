-- uses: scheduled_loads
SELECT arrived_at::DATE AS arrival_day, count(*) AS n_rows,
       count(DISTINCT upper(trim(sample_id, ' '))) AS n_samples,
       count(*) FILTER (is_valid IS NOT TRUE) AS n_invalid, count(*) FILTER (NOT qc_pass) AS n_failed,
       count(*) FILTER (arrived_at > loaded_at + INTERVAL 24 HOUR) AS n_late,
       count(*) FILTER (loaded_at IS NULL) AS n_unstamped
FROM scheduled_loads GROUP BY ALL
