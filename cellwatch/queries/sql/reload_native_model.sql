-- Both saved models' reconstruction of every window, with their sizes.
-- uses: network_states_of_loaded_rows
WITH sizes AS (
    SELECT
        model_name,
        max(shape[1]) FILTER (layer = 'encoder' AND tensor = 'recurrent_kernel') AS latent_dim,
        sum(len(weights))::BIGINT AS n_weights
    FROM model_weights
    GROUP BY ALL
)
SELECT
    model_name, end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    window_id, latent_dim, n_weights,
    list(h ORDER BY step) AS reconstruction,
    avg(abs(h[1] - x[step - 5][1]) + abs(h[2] - x[step - 5][2])) / 2 AS mae
FROM network_states_of_loaded_rows
JOIN residual_windows_of_loaded_rows USING (sid, window_id)
JOIN sizes USING (model_name)
WHERE step > 5
GROUP BY ALL
