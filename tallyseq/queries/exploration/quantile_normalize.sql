-- uses: log_values
WITH pool AS (
    SELECT value AS low, (sum(count(*)) OVER (ORDER BY value) - count(*) / 2) / sum(count(*)) OVER () AS low_at
    FROM log_values GROUP BY value
), stretches AS (
    SELECT *, lead(low) OVER (ORDER BY low) AS high, lead(low_at) OVER (ORDER BY low) AS high_at FROM pool
), ranked AS (
    SELECT gene_id, sample_id,
           (rank() OVER in_sample - 1 + count(*) OVER in_sample) / 2 / count(*) OVER (PARTITION BY sample_id) AS mid_rank
    FROM log_values WINDOW in_sample AS (PARTITION BY sample_id ORDER BY value)
)
SELECT gene_id, sample_id,
       coalesce(low + (high - low) * (mid_rank - low_at) / (high_at - low_at), low, (SELECT min(low) FROM pool))
           AS normalized_log2
FROM ranked ASOF LEFT JOIN stretches ON mid_rank >= low_at
