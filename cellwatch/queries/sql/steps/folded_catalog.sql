-- The rows of series_catalog with folded keys, and the whole key as one text.
SELECT
    *,
    to_json([
        end_sales_context_sales_ch, concat_type_order, departement,
        logistics_delivery_mode, device_brand_label, departement_livraison
    ])::VARCHAR AS sid
FROM (SELECT * REPLACE (
    upper(rtrim(end_sales_context_sales_ch, ' ')) AS end_sales_context_sales_ch,
    upper(rtrim(concat_type_order, ' ')) AS concat_type_order,
    upper(rtrim(departement, ' ')) AS departement,
    upper(rtrim(logistics_delivery_mode, ' ')) AS logistics_delivery_mode,
    upper(rtrim(device_brand_label, ' ')) AS device_brand_label,
    upper(rtrim(departement_livraison, ' ')) AS departement_livraison
) FROM series_catalog)
