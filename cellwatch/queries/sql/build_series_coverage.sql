-- Every series of the kept pairs with the active days of its cells.
-- uses: retained_series_days, cell_active_days
WITH own_cells AS (
    SELECT DISTINCT vals, pair_id, vals[place_1] AS val_1, vals[place_2] AS val_2
    FROM retained_series_days, kept_pairs
)
SELECT
    vals[1] AS concat_type_order, vals[2] AS code_banque,
    vals[3] AS end_sales_context_sales_ch, vals[4] AS departement,
    vals[5] AS domaine_email, vals[6] AS logistics_delivery_mode,
    vals[7] AS delivery_point_id, vals[8] AS code_point_vente,
    vals[9] AS device_brand_label, vals[10] AS departement_livraison,
    list(coalesce(active_days, 0) ORDER BY pair_id) AS st,
    count(nullif(active_days, 0))::INT AS somme_bool,
    coalesce(sum(active_days), 0)::BIGINT AS somme_tot,
    somme_tot / nullif(somme_bool, 0) AS avg_steps,
    avg_steps / 367 AS avg_steps_percent
FROM own_cells LEFT JOIN cell_active_days USING (pair_id, val_1, val_2)
GROUP BY vals
