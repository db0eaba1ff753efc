-- uses: scheduled_loads
WITH marks AS (
    SELECT run_no, max(max(loaded_at) FILTER (is_valid))
                   OVER (ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark
    FROM scheduled_loads GROUP BY run_no
)
SELECT run_no, load_id, high_mark, count(*) FILTER (high_mark IS NULL OR loaded_at > high_mark) AS n_taken,
       count(*) FILTER (loaded_at = high_mark) AS n_tied, count(*) FILTER (loaded_at < high_mark) AS n_late,
       count(*) - n_taken - n_tied - n_late AS n_unstamped
FROM scheduled_loads JOIN marks USING (run_no) GROUP BY run_no, load_id, high_mark
