-- uses: clean_catalogue
SELECT sample_id, condition, count(*) AS n_rows FROM clean_catalogue GROUP BY ALL
