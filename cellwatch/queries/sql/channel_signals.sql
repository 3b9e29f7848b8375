-- The count and price signals, raw and standardized.
-- uses: signals_of_loaded_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    mean_count, mean_price, mean_count_n, mean_price_n
FROM signals_of_loaded_rows
