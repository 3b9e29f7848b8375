-- The published results of the best-covered series, without colliding rows.
-- uses: scores_of_top_rows
SELECT * FROM (
    SELECT
        day::TIMESTAMP AS recorded_date,
        coalesce(end_sales_context_sales_ch, '') AS end_sales_context_sales_ch,
        coalesce(concat_type_order, '') AS concat_type_order,
        coalesce(departement, '') AS departement,
        coalesce(logistics_delivery_mode, '') AS logistics_delivery_mode,
        coalesce(device_brand_label, '') AS device_brand_label,
        coalesce(departement_livraison, '') AS departement_livraison,
        [*COLUMNS('^fs_\d+$')] AS fs, [*COLUMNS('^fp_\d+$')] AS fp, mean_count, mean_price,
        [*COLUMNS('^fp_\d+_n$')] AS fp_n, [*COLUMNS('^fs_\d+_n$')] AS fs_n,
        mean_count_n, mean_price_n, mean_count_t, mean_price_t, mean_count_r, mean_price_r,
        mean_count_f_ae, mean_price_f_ae,
        mse_auto, mde_auto, mae_auto, r2s_auto, map_auto, is_scored
    FROM scores_of_top_rows
)
QUALIFY count(*) OVER (PARTITION BY
    recorded_date, end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison
) = 1
