-- The rows whose residuals are defined.
-- uses: decomposed_of_loaded_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    mean_count_r, mean_price_r
FROM decomposed_of_loaded_rows
WHERE mean_count_r IS NOT NULL AND mean_price_r IS NOT NULL
