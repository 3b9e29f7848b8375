-- Every order row with its day and folded dimensions.
SELECT
    order_id, idnt_comp_fact, total_price_ttc, loaded_at,
    recorded_date::DATE AS day,
    upper(rtrim(concat_type_order, ' ')) AS concat_type_order,
    upper(rtrim(substr(iban, 5, 5), ' ')) AS code_banque,
    upper(rtrim(end_sales_context_sales_ch, ' ')) AS end_sales_context_sales_ch,
    upper(rtrim(left(lpad(trim(titulaire_zip_code, ' '), 5, '0'), 2), ' ')) AS departement,
    upper(rtrim(regexp_extract_all(titulaire_email, '[^@]+')[2], ' ')) AS domaine_email,
    upper(rtrim(logistics_delivery_mode, ' ')) AS logistics_delivery_mode,
    upper(rtrim(delivery_point_id, ' ')) AS delivery_point_id,
    upper(rtrim(code_point_vente, ' ')) AS code_point_vente,
    upper(rtrim(device_brand_label, ' ')) AS device_brand_label,
    upper(rtrim(left(lpad(trim(zipcode, ' '), 5, '0'), 2), ' ')) AS departement_livraison,
    upper(rtrim(substr(iban, 5, 10), ' ')) AS code_banque_guichet,
    upper(rtrim(lpad(trim(titulaire_zip_code, ' '), 5, '0'), ' ')) AS code_postal,
    upper(rtrim(lpad(trim(zipcode, ' '), 5, '0'), ' ')) AS code_postal_livraison
FROM order_facts
