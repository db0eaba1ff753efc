-- The sample at each position of a file's first accession line.
-- uses: sample_fields
SELECT file_name, series_id, sample_position, field AS sample_id
FROM sample_fields WHERE meta_key = 'Sample_geo_accession' AND occurrence = 1
