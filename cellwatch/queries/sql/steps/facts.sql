-- The order rows with their ten dimension values as a list, and their series key as one text.
-- uses: order_rows
SELECT
    *,
    [
        concat_type_order, code_banque, end_sales_context_sales_ch, departement,
        domaine_email, logistics_delivery_mode, delivery_point_id, code_point_vente,
        device_brand_label, departement_livraison
    ] AS vals,
    to_json([
        end_sales_context_sales_ch, concat_type_order, departement,
        logistics_delivery_mode, device_brand_label, departement_livraison
    ])::VARCHAR AS sid
FROM order_rows
