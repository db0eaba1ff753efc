-- uses: listed_samples, parse_metadata
SELECT file_name, sample_position, sample_id,
       arg_max(meta_value, occurrence) FILTER (meta_key = 'Sample_title') AS title,
       arg_max(meta_value, occurrence) FILTER (meta_key = 'Sample_source_name_ch1') AS source_name,
       arg_max(meta_value, occurrence) FILTER (meta_key = 'Sample_organism_ch1') AS organism,
       arg_max(meta_value, occurrence) FILTER (meta_key = 'Sample_platform_id') AS platform_id,
       arg_max(meta_value, occurrence) FILTER (meta_key = 'Sample_description') AS description,
       coalesce(list(meta_value ORDER BY occurrence) FILTER (meta_key = 'Sample_characteristics_ch1'), [])
           AS characteristics
FROM listed_samples LEFT JOIN parse_metadata USING (file_name, sample_position, sample_id)
GROUP BY ALL
