-- Every pair's cells, and the load at which it reached the limit.
-- uses: build_pair_table, all_cells
SELECT col_1, col_2, cardinality, kept, first_seen AS outgrown_at
FROM build_pair_table LEFT JOIN (
    FROM all_cells QUALIFY row_number() OVER (PARTITION BY col_1, col_2 ORDER BY first_seen) = 1000
) USING (col_1, col_2)
