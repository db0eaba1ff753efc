-- uses: identified_counts
WITH profiles AS (
    SELECT sample_id, list_sort(list(DISTINCT {gene: gene_id, reads: raw_count})) AS profile
    FROM identified_counts WHERE raw_count > 0 GROUP BY ALL
)
SELECT sample_id, min(sample_id) OVER alike AS first_sample_id, count(*) OVER alike AS group_size,
       len(profile) AS n_pairs
FROM profiles WINDOW alike AS (PARTITION BY profile) QUALIFY group_size > 1
