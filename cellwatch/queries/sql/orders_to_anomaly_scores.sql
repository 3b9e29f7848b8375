-- The scores of the panel built from the orders.
-- uses: scores_of_recent_dense_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    mean_count_r, mean_price_r, mean_count_f_ae, mean_price_f_ae,
    mse_auto, mde_auto, mae_auto, r2s_auto, map_auto, is_scored
FROM scores_of_recent_dense_rows
