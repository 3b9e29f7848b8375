-- Every unordered pair of dimensions.
-- uses: dimension_names
SELECT a.name AS col_1, b.name AS col_2, a.place AS place_1, b.place AS place_2
FROM dimension_names a JOIN dimension_names b ON a.place < b.place
