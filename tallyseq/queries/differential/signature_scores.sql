-- uses: log_values, build_signatures
WITH standardised AS (
    SELECT sample_id, direction, (value - avg(value) OVER gene) / stddev_samp(value) OVER gene AS z
    FROM log_values JOIN build_signatures USING (gene_id) WHERE direction <> 'UNCHANGED'
    WINDOW gene AS (PARTITION BY gene_id)
)
SELECT sample_id, count(*) FILTER (direction = 'UP') AS n_up, count(*) FILTER (direction = 'DOWN') AS n_down,
       avg(CASE direction WHEN 'UP' THEN z ELSE -z END) AS score
FROM standardised GROUP BY ALL
