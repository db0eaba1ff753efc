-- The condition, tissue, series and platform of each sample, where the catalogue names exactly one.
-- uses: clean_catalogue
WITH stated AS (
    SELECT sample_id, unnest(['CONDITION', 'TISSUE', 'SERIES', 'PLATFORM']) AS factor,
           unnest([nullif(condition, 'UNKNOWN'), nullif(upper(trim(tissue, ' ')), ''), geo_accession, platform_id])
               AS level
    FROM clean_catalogue
)
SELECT sample_id, factor, max(level) AS level FROM stated GROUP BY ALL HAVING count(DISTINCT level) = 1
