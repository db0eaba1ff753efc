WITH wanted AS (
    SELECT coalesce(upper(trim(accession, ' ')), '') AS accession,
           count(*) AS n_requests, min(requested_at) AS first_requested_at
    FROM series_requests GROUP BY 1
), located AS (
    SELECT *, accession || '_series_matrix.txt.gz' AS file_name,
           regexp_full_match(accession, 'GSE[0-9]+') AS valid
    FROM wanted
)
SELECT accession, n_requests, first_requested_at,
       CASE WHEN valid THEN left(accession, greatest(length(accession) - 3, 3)) || 'nnn/' || accession
                            || '/matrix/' || file_name END AS archive_path,
       CASE WHEN NOT valid THEN 'INVALID'
            WHEN file_name IN (SELECT file_name FROM archive_files) THEN 'CACHED'
            ELSE 'TO_FETCH' END AS status
FROM located
