-- Trend, weekly pattern and residual of both signals.
-- uses: decomposed_of_loaded_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    count_trend, count_seasonal, mean_count_r, price_trend, price_seasonal, mean_price_r
FROM decomposed_of_loaded_rows
