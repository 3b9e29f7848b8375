-- The standardized signals shifted to at least 1.
-- uses: decomposed_of_loaded_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    mean_count_s, mean_price_s
FROM decomposed_of_loaded_rows
