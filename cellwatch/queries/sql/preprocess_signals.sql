-- Both signals in all their forms.
-- uses: decomposed_of_loaded_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    mean_count, mean_price, mean_count_n, mean_price_n, mean_count_ma, mean_price_ma,
    mean_count_t, mean_price_t, mean_count_s, mean_price_s, mean_count_r, mean_price_r
FROM decomposed_of_loaded_rows
