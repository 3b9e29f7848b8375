-- One catalog row per series, ranked by coverage.
-- uses: folded_catalog
SELECT
    row_number() OVER (ORDER BY
        max(avg_steps_percent) FILTER (isfinite(avg_steps_percent)) DESC NULLS LAST,
        end_sales_context_sales_ch NULLS LAST, concat_type_order NULLS LAST,
        departement NULLS LAST, logistics_delivery_mode NULLS LAST,
        device_brand_label NULLS LAST, departement_livraison NULLS LAST
    )::INT AS coverage_rank,
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    max(somme_bool) AS somme_bool,
    max(avg_steps_percent) FILTER (isfinite(avg_steps_percent)) AS avg_steps_percent,
    any_value(sid) AS sid
FROM folded_catalog
GROUP BY
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison
