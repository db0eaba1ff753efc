-- Once caught up, the stream agrees with a full build.
-- uses: build_signatures
SELECT * FROM build_signatures
