-- Both saved models' mean errors per series.
-- uses: scores_of_loaded_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    count(*) AS n_scored,
    avg(mse_auto) AS production_mse, avg(mse) AS candidate_mse,
    avg(mae_auto) AS production_mae, avg(mae) AS candidate_mae,
    count(*) FILTER (mse < mse_auto - 1e-9) AS n_candidate_better
FROM scores_of_loaded_rows JOIN (
    SELECT sid, day, mse_auto AS mse, mae_auto AS mae
    FROM model_scores_of_loaded_rows
    WHERE model_name = 'candidate'
) USING (sid, day)
WHERE is_scored
GROUP BY ALL
