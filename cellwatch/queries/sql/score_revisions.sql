-- How later days changed the scores up to July 2021.
-- uses: scores_of_loaded_rows, scores_of_rows_to_july
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    mse_before, mse_auto AS mse_after, mse_after - mse_before AS mse_change,
    mse_before IS NULL AS newly_scored
FROM scores_of_loaded_rows JOIN (
    SELECT sid, day, if(is_scored, mse_auto, NULL) AS mse_before FROM scores_of_rows_to_july
) USING (sid, day)
WHERE is_scored
