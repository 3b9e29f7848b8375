-- The pair behind each channel of the panel, with its places in the registry and the key.
-- uses: dimension_names
SELECT channel, a.place AS place_1, b.place AS place_2, key_1, key_2
FROM (VALUES
    (0, 1, 2), (1, 1, 3), (2, 1, 4), (3, 1, 5), (4, 1, 6), (5, 2, 3),
    (6, 2, 4), (7, 2, 5), (8, 2, 6), (9, 3, 4), (10, 4, 5), (11, 4, 6)
) AS listed (channel, key_1, key_2), (SELECT [
    'end_sales_context_sales_ch', 'concat_type_order', 'departement',
    'logistics_delivery_mode', 'device_brand_label', 'departement_livraison'
] AS keys), dimension_names a, dimension_names b
WHERE a.name = keys[key_1] AND b.name = keys[key_2]
