-- The hundred largest residuals of the panel built from the orders.
-- uses: decomposed_of_dense_rows
SELECT
    row_number() OVER (ORDER BY
        round(severity, 9) DESC, day,
        end_sales_context_sales_ch NULLS LAST, concat_type_order NULLS LAST,
        departement NULLS LAST, logistics_delivery_mode NULLS LAST,
        device_brand_label NULLS LAST, departement_livraison NULLS LAST
    )::INT AS severity_rank,
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    day, mean_count_r, mean_price_r, severity
FROM (
    SELECT *, greatest(abs(mean_count_r), abs(mean_price_r)) AS severity
    FROM decomposed_of_dense_rows
)
WHERE severity IS NOT NULL
QUALIFY severity_rank <= 100
