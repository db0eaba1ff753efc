-- Once caught up, the stream agrees with the batch job.
-- uses: normalize_counts
SELECT * FROM normalize_counts
