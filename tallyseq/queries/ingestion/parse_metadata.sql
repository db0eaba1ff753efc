-- uses: sample_fields, listed_samples
SELECT file_name, sample_position, sample_id, meta_key, occurrence, field AS meta_value
FROM listed_samples JOIN sample_fields USING (file_name, sample_position)
WHERE meta_key <> 'Sample_geo_accession'
