-- Each dimension's values, and whether a kept pair retains it.
-- uses: facts, kept_pairs
SELECT *, kept_pairs > 0 AS retained
FROM (
    SELECT
        name AS dimension,
        (SELECT count(DISTINCT [vals[place]]) FROM facts) AS n_values,
        (SELECT count(*) FROM facts WHERE vals[place] IS NULL) AS n_null_rows,
        (SELECT count(*)::INT FROM kept_pairs WHERE place IN (place_1, place_2)) AS kept_pairs
    FROM dimension_names
)
