-- uses: log_values
WITH RECURSIVE sweeps AS (
    SELECT 0 AS sweep, gene_id, sample_id, value, 0::DOUBLE AS gene_effect, 0::DOUBLE AS sample_effect
    FROM log_values
    UNION ALL
    SELECT sweep + 1, gene_id, sample_id, value, level, median(value - level) OVER (PARTITION BY sample_id)
    FROM (SELECT *, median(value - sample_effect) OVER (PARTITION BY gene_id) AS level FROM sweeps WHERE sweep < 5)
), effects AS (
    SELECT unnest(['GENE', 'SAMPLE']) AS effect_kind, unnest([gene_id, sample_id]) AS member_id,
           unnest([gene_effect, sample_effect]) AS fitted
    FROM sweeps WHERE sweep = 5
)
SELECT effect_kind, member_id, count(*) AS n_values,
       max(CASE WHEN abs(fitted) < 1e-6 THEN 0 ELSE fitted END) AS effect
FROM effects GROUP BY ALL
