-- The worst one percent of the scored rows.
-- uses: flagged_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    mse_auto, mean_count_r, mean_price_r, threshold
FROM flagged_rows
