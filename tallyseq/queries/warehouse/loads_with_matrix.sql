-- The delivered rows, seen by a first run, and the normalised matrix as a later load, seen by a second.
-- uses: normalize_matrix
SELECT * EXCLUDE (arrived_at, load_id), 1 AS run_no FROM expression_loads
UNION ALL BY NAME
SELECT *, 2 AS run_no,
       (SELECT coalesce(max(loaded_at) + INTERVAL 1 SECOND, TIMESTAMP '2025-07-01') FROM expression_loads)
           AS loaded_at
FROM normalize_matrix
