-- The series days around New Year, with the measures of their cells in pair order.
-- uses: retained_series_days, build_cell_daily_stats, cell_active_days, daily_totals
WITH own_cells AS (
    SELECT
        day, vals, pair_id, vals[place_1] AS val_1, vals[place_2] AS val_2,
        val_1 IS NULL OR val_2 IS NULL AS has_null
    FROM retained_series_days, kept_pairs
    WHERE day BETWEEN DATE '2021-12-20' AND DATE '2022-01-19'
), measured AS (
    SELECT
        day, vals, pair_id, active_days,
        if(has_null, 0, count_tot)::DOUBLE AS n_orders,
        if(has_null, 0, price_sum::DOUBLE) AS total,
        if(has_null, 0, price_avg) AS mean,
        if(has_null, 0, price_max::DOUBLE) AS highest
    FROM own_cells
    LEFT JOIN build_cell_daily_stats USING (pair_id, val_1, val_2, day)
    LEFT JOIN cell_active_days USING (pair_id, val_1, val_2)
)
SELECT
    day,
    vals[1] AS concat_type_order, vals[2] AS code_banque,
    vals[3] AS end_sales_context_sales_ch, vals[4] AS departement,
    vals[5] AS domaine_email, vals[6] AS logistics_delivery_mode,
    vals[7] AS delivery_point_id, vals[8] AS code_point_vente,
    vals[9] AS device_brand_label, vals[10] AS departement_livraison,
    count(nullif(active_days, 0))::INT AS somme_bool,
    list(n_orders ORDER BY pair_id) AS count_tot,
    list(total ORDER BY pair_id) AS price_sum,
    list(n_orders / whole.count_tot ORDER BY pair_id) AS c_tot,
    list(total / nullif(whole.price_sum, 0) ORDER BY pair_id) AS p_sum,
    list(mean / nullif(whole.price_avg, 0) ORDER BY pair_id) AS p_avg,
    list(highest / nullif(whole.price_max, 0) ORDER BY pair_id) AS p_max
FROM measured JOIN daily_totals whole USING (day)
GROUP BY day, vals
