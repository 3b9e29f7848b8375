-- The pair table of the registry with bank branch and full postcodes.
-- uses: order_rows
WITH registry AS (
    SELECT unnest(names) AS name, generate_subscripts(names, 1) AS place
    FROM (SELECT [
        'concat_type_order', 'code_banque', 'end_sales_context_sales_ch',
        'code_banque_guichet', 'code_postal', 'departement',
        'domaine_email', 'logistics_delivery_mode', 'delivery_point_id',
        'code_point_vente', 'device_brand_label', 'code_postal_livraison',
        'departement_livraison'
    ] AS names)
), listed AS (
    SELECT [
        concat_type_order, code_banque, end_sales_context_sales_ch,
        code_banque_guichet, code_postal, departement,
        domaine_email, logistics_delivery_mode, delivery_point_id,
        code_point_vente, device_brand_label, code_postal_livraison,
        departement_livraison
    ] AS vals
    FROM order_rows
), counted AS (
    SELECT
        a.name AS col_1, b.name AS col_2,
        count(DISTINCT (vals[a.place], vals[b.place])) FILTER (vals IS NOT NULL) AS cardinality
    FROM registry a JOIN registry b ON a.place < b.place LEFT JOIN listed ON true
    GROUP BY ALL
)
SELECT
    row_number() OVER (ORDER BY cardinality, col_1, col_2)::INT AS pair_id,
    *, cardinality < 1000 AS kept
FROM counted
