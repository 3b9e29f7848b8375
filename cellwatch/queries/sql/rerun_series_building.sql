-- Control totals of every kept pair, with all dimensions and then without the order type.
-- uses: facts, build_pair_table, kept_pairs, build_cell_daily_stats, cell_active_days, daily_totals
WITH run_pairs AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY moment ORDER BY pair_id)::INT AS run_pair_id
    FROM build_pair_table JOIN kept_pairs USING (pair_id),
        (VALUES ('stopped'), ('finished')) AS moments(moment)
    WHERE moment = 'stopped' OR 'concat_type_order' NOT IN (col_1, col_2)
), run_days AS (
    SELECT DISTINCT
        moment, day,
        list_transform(vals, lambda value, place: if(place IN places, value, NULL)) AS vals
    FROM facts,
        (SELECT moment, flatten(list([place_1, place_2])) AS places FROM run_pairs GROUP BY 1)
), own_cells AS MATERIALIZED (
    SELECT moment, day, vals, pair_id, vals[place_1] AS val_1, vals[place_2] AS val_2
    FROM run_days JOIN run_pairs USING (moment)
), of_series AS (
    SELECT moment, pair_id, sum(active_days) AS active_days
    FROM (SELECT DISTINCT * EXCLUDE (day) FROM own_cells)
    JOIN cell_active_days USING (pair_id, val_1, val_2)
    GROUP BY ALL
), of_series_days AS (
    SELECT
        moment, pair_id,
        sum(cell.count_tot) AS count_total, sum(cell.count_tot / whole.count_tot) AS share_total
    FROM own_cells
    JOIN build_cell_daily_stats cell USING (pair_id, val_1, val_2, day)
    JOIN daily_totals whole USING (day)
    GROUP BY ALL
), of_cells AS (
    SELECT pair_id, count(DISTINCT (val_1, val_2)) AS n_cells, count(*) AS n_cell_days
    FROM build_cell_daily_stats
    GROUP BY ALL
)
SELECT
    moment, run_pair_id AS pair_id, col_1, col_2, cardinality,
    coalesce(n_cells, 0) AS n_cells,
    coalesce(n_cell_days, 0) AS n_cell_days,
    coalesce(active_days, 0)::BIGINT AS active_days,
    coalesce(count_total, 0)::DOUBLE AS count_total,
    coalesce(share_total, 0) AS share_total
FROM run_pairs
LEFT JOIN of_cells USING (pair_id)
LEFT JOIN of_series USING (moment, pair_id)
LEFT JOIN of_series_days USING (moment, pair_id)
