-- uses: usable_counts, clean_catalogue
WITH platforms AS (
    SELECT sample_id, min(platform_id) AS platform_id FROM clean_catalogue GROUP BY 1
), windowed AS (
    SELECT coalesce(platform_id, 'UNKNOWN') AS platform_id,
           date_trunc('week', counted_at)::DATE - unnest([0, 7]) AS window_start, gene_id, raw_count
    FROM usable_counts LEFT JOIN platforms ON platforms.sample_id = upper(trim(usable_counts.sample_id, ' '))
    WHERE counted_at IS NOT NULL
)
SELECT platform_id, window_start, count(*) AS n_rows, sum(raw_count) AS total_counts,
       avg((raw_count = 0)::DOUBLE) AS zero_share,
       coalesce(sum(raw_count) FILTER (gene_id ILIKE 'MT-%'), 0) / greatest(total_counts, 1) AS mito_fraction
FROM windowed GROUP BY platform_id, window_start
