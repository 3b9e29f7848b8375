-- The production model's reconstruction of every window.
-- uses: scores_of_loaded_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    pos // 5 AS window_id, pos % 5 AS step, mean_count_f_ae, mean_price_f_ae
FROM scores_of_loaded_rows
WHERE is_covered
