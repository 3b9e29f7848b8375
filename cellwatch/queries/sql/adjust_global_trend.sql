-- The standardized signals relative to all series of the day.
-- uses: decomposed_of_loaded_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    mean_count_t, mean_price_t
FROM decomposed_of_loaded_rows
