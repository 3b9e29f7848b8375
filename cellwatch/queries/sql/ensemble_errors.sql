-- Each error averaged over all models that predicted the row.
-- uses: scores_of_loaded_rows, peer_scores
WITH errors AS (
    SELECT sid, day, mse, mde, mae, r2s, mape FROM peer_scores
    UNION ALL
    SELECT sid, day, mse_auto, mde_auto, mae_auto, r2s_auto, map_auto FROM scores_of_loaded_rows
)
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    count(*)::INT AS n_models, avg(mse) AS mse_mean, avg(mde) AS mde_mean, avg(mae) AS mae_mean,
    avg(r2s) AS r2s_mean, avg(mape) AS map_mean, is_scored
FROM scores_of_loaded_rows JOIN errors USING (sid, day)
GROUP BY ALL
