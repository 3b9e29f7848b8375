-- The pairs below the cardinality limit.
-- uses: build_pair_table, dimension_pairs
SELECT pair_id, place_1, place_2 FROM build_pair_table JOIN dimension_pairs USING (col_1, col_2)
WHERE kept
