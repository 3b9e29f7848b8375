-- All pairs, numbered by their cells.
-- uses: all_cells, dimension_pairs
SELECT
    row_number() OVER (ORDER BY cardinality, col_1, col_2)::INT AS pair_id,
    col_1, col_2, cardinality, cardinality < 1000 AS kept
FROM (
    SELECT col_1, col_2, count(n_rows) AS cardinality
    FROM dimension_pairs LEFT JOIN all_cells USING (col_1, col_2)
    GROUP BY ALL
)
