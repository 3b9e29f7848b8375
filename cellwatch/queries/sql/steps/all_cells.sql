-- Every cell of every pair, with its rows and the load that first brought it.
-- uses: facts, dimension_pairs
SELECT
    col_1, col_2, vals[place_1] AS val_1, vals[place_2] AS val_2,
    count(*) AS n_rows, min(loaded_at) AS first_seen
FROM facts, dimension_pairs
GROUP BY ALL
