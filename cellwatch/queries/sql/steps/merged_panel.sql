-- One panel row per series and day.
-- uses: folded_panel
SELECT
    sid, end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, recorded_date AS day,
    max(CASE WHEN isfinite(COLUMNS('^f[sp]_\d+$')) THEN COLUMNS('^f[sp]_\d+$') END)
FROM folded_panel
WHERE recorded_date IS NOT NULL
GROUP BY ALL
