-- The number of cells of every triple of dimensions.
-- uses: facts, dimension_pairs
SELECT *, cardinality < 1000 AS kept
FROM (
    SELECT
        col_1, col_2, name AS col_3,
        count(DISTINCT (vals[place_1], vals[place_2], vals[place]))
            FILTER (vals IS NOT NULL) AS cardinality
    FROM dimension_pairs JOIN dimension_names ON place_2 < place LEFT JOIN facts ON true
    GROUP BY ALL
)
