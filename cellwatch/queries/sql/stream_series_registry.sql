-- Every series with its own orders' first and last activity.
-- uses: facts
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    count(*) AS n_orders, min(day) AS first_day, max(day) AS last_day,
    count(DISTINCT day)::INT AS n_days, min(loaded_at) AS first_loaded_at
FROM facts
GROUP BY ALL
