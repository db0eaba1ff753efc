-- uses: listed_samples
WITH RECURSIVE members AS (
    SELECT DISTINCT series_id, upper(sample_id) AS sample_id FROM listed_samples WHERE sample_id <> ''
), links AS (
    SELECT DISTINCT one.series_id AS via, other.series_id AS onward
    FROM members one JOIN members other USING (sample_id)
), reach(series_id, via) AS (
    SELECT DISTINCT series_id, series_id FROM series_lines
    UNION
    SELECT series_id, onward FROM reach JOIN links USING (via)
), families AS (
    SELECT series_id, min(via) AS family_id FROM reach GROUP BY ALL
), sizes AS (
    SELECT family_id, count(DISTINCT series_id) AS n_series, count(DISTINCT sample_id) AS n_samples
    FROM families LEFT JOIN members USING (series_id) GROUP BY ALL
)
SELECT series_id, family_id, n_series, n_samples FROM families JOIN sizes USING (family_id)
