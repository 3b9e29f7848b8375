-- The production encoder's last state for every window.
-- uses: network_states_of_loaded_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    window_id, start_day, h AS latent
FROM residual_windows_of_loaded_rows JOIN network_states_of_loaded_rows USING (sid, window_id)
WHERE model_name = 'production' AND step = 5
