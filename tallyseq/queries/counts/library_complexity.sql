-- uses: detected_genes
WITH ranked AS (
    SELECT *, row_number() OVER most_first AS place, sum(reads) OVER most_first AS reads_so_far,
           sum(reads) OVER (PARTITION BY sample_id) AS total
    FROM detected_genes WINDOW most_first AS (PARTITION BY sample_id ORDER BY reads DESC, gene_id)
)
SELECT sample_id, arg_min(gene_id, place) AS top_gene_id,
       sum(reads) FILTER (place <= 20) / sum(reads) AS top_20_share,
       min(place) FILTER (reads_so_far >= total / 2) AS genes_for_half, count(*) AS n_detected
FROM ranked GROUP BY ALL
