-- Once caught up, the stream agrees with the batch query.
-- uses: sample_qc
SELECT * FROM sample_qc
