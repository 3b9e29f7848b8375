-- The hundred highest scores of the panel built from the orders.
-- uses: scores_of_recent_dense_rows
SELECT *
FROM scores_of_recent_dense_rows
WHERE is_scored
ORDER BY round(mse_auto, 9) DESC, day,
        end_sales_context_sales_ch NULLS LAST, concat_type_order NULLS LAST,
        departement NULLS LAST, logistics_delivery_mode NULLS LAST,
        device_brand_label NULLS LAST, departement_livraison NULLS LAST
LIMIT 100
