-- The gap-free panel of the best-covered series.
-- uses: dense_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    day, somme_bool, COLUMNS('^f[sp]_\d+$')
FROM dense_rows
