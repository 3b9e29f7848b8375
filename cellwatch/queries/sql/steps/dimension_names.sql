-- The ten dimensions and their places in the registry.
SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
FROM (SELECT [
    'concat_type_order', 'code_banque', 'end_sales_context_sales_ch', 'departement',
    'domaine_email', 'logistics_delivery_mode', 'delivery_point_id', 'code_point_vente',
    'device_brand_label', 'departement_livraison'
] AS names)
