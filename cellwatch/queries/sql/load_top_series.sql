-- The best-covered series over the analysis period.
-- uses: top_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    array_to_string([coalesce(part, '-1') FOR part IN sid::JSON::VARCHAR[]], '/') AS series_label,
    (row_number() OVER (PARTITION BY sid ORDER BY day) - 1)::INT AS pos,
    somme_bool, COLUMNS('^f[sp]_\d+$')
FROM top_rows
