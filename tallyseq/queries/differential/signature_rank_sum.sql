-- U from the sum of the tumour rows' mid-ranks.
-- uses: labelled_values
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY gene_id ORDER BY tpm)
              + (count(*) OVER (PARTITION BY gene_id, tpm) - 1) / 2 AS mid_rank
    FROM labelled_values
)
SELECT gene_id, count(*) FILTER (is_tumor) AS n_tumor, count(*) FILTER (NOT is_tumor) AS n_normal,
       sum(mid_rank) FILTER (is_tumor) - n_tumor * (n_tumor + 1) / 2 AS u_statistic,
       u_statistic / (n_tumor * n_normal) AS auc
FROM ranked GROUP BY gene_id HAVING n_tumor > 0 AND n_normal > 0
