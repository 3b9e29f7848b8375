-- The size of the series tables under five cardinality limits.
-- uses: facts, build_pair_table
WITH limits AS (
    SELECT
        max_cardinality,
        count(pair_id)::INT AS n_pairs,
        coalesce(sum(cardinality), 0)::BIGINT AS n_cells,
        list_distinct(flatten(list([place_1, place_2]))) AS places
    FROM (SELECT unnest([100, 500, 1000, 5000, 50000]) AS max_cardinality)
    LEFT JOIN (build_pair_table JOIN dimension_pairs USING (col_1, col_2))
        ON cardinality < max_cardinality
    GROUP BY ALL
)
SELECT
    max_cardinality, n_pairs, len(places)::INT AS n_dimensions, n_cells,
    count(DISTINCT list_select(vals, places)) AS n_series,
    count(DISTINCT (list_select(vals, places), day)) FILTER (vals IS NOT NULL) AS n_series_days
FROM limits LEFT JOIN facts ON n_pairs > 0
GROUP BY ALL
