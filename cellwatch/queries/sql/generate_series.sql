-- The daily shares of every observed series day in each kept pair.
-- uses: retained_series_days, build_cell_daily_stats, daily_totals
WITH own_cells AS (
    SELECT
        day, vals, pair_id, vals[place_1] AS val_1, vals[place_2] AS val_2,
        val_1 IS NULL OR val_2 IS NULL AS has_null
    FROM retained_series_days, kept_pairs
)
SELECT
    day,
    vals[1] AS concat_type_order, vals[2] AS code_banque,
    vals[3] AS end_sales_context_sales_ch, vals[4] AS departement,
    vals[5] AS domaine_email, vals[6] AS logistics_delivery_mode,
    vals[7] AS delivery_point_id, vals[8] AS code_point_vente,
    vals[9] AS device_brand_label, vals[10] AS departement_livraison,
    pair_id,
    if(has_null, 0, cell.count_tot) / whole.count_tot AS c_tot,
    if(has_null, 0, cell.price_sum::DOUBLE) / nullif(whole.price_sum, 0) AS p_sum,
    if(has_null, 0, cell.price_avg) / nullif(whole.price_avg, 0) AS p_avg,
    if(has_null, 0, cell.price_max::DOUBLE) / nullif(whole.price_max, 0) AS p_max
FROM own_cells
LEFT JOIN build_cell_daily_stats cell USING (pair_id, val_1, val_2, day)
LEFT JOIN daily_totals whole USING (day)
