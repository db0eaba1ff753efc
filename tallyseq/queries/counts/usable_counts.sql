-- The long counts that have a sample and a finite count of at least 0.
SELECT * FROM read_counts WHERE sample_id IS NOT NULL AND isfinite(raw_count) AND raw_count >= 0
