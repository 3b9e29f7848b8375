-- Each day's ten highest scores.
-- uses: scores_of_loaded_rows
SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY
        round(mse_auto, 9) DESC,
        end_sales_context_sales_ch NULLS LAST, concat_type_order NULLS LAST,
        departement NULLS LAST, logistics_delivery_mode NULLS LAST,
        device_brand_label NULLS LAST, departement_livraison NULLS LAST
    )::INT AS day_rank,
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    mse_auto, mean_count_r, mean_price_r
FROM scores_of_loaded_rows
WHERE is_scored
QUALIFY day_rank <= 10
