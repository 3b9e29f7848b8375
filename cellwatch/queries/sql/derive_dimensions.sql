-- The day and ten dimensions of every order row.
-- uses: order_rows
SELECT
    order_id, day,
    concat_type_order, code_banque, end_sales_context_sales_ch, departement,
    domaine_email, logistics_delivery_mode, delivery_point_id, code_point_vente,
    device_brand_label, departement_livraison
FROM order_rows
