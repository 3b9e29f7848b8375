-- The channels standardized within their series.
-- uses: zscores_of_loaded_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    COLUMNS('^fp_\d+_n$'), COLUMNS('^fs_\d+_n$')
FROM zscores_of_loaded_rows
