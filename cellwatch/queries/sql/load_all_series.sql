-- All series, clean and numbered by day.
-- uses: loaded_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    (row_number() OVER (PARTITION BY sid ORDER BY day) - 1)::INT AS pos,
    somme_bool, COLUMNS('^f[sp]_\d+$')
FROM loaded_rows
