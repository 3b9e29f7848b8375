-- The keys that repeat in each input table.
-- uses: folded_catalog, folded_panel
SELECT
    table_name, order_id, idnt_comp_fact,
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    day, n_rows, n_versions > 1 AS is_conflict
FROM (
    SELECT
        'order_facts' AS table_name, order_id,
        count(*) AS n_rows, count(DISTINCT t) AS n_versions
    FROM order_facts t GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        'account_risk' AS table_name, idnt_comp_fact,
        count(*) AS n_rows, count(DISTINCT t) AS n_versions
    FROM account_risk t GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        'series_catalog' AS table_name, * EXCLUDE (somme_bool, avg_steps_percent),
        count(*) AS n_rows, count(DISTINCT t) AS n_versions
    FROM folded_catalog t GROUP BY ALL
    UNION ALL BY NAME
    SELECT
        'series_panel' AS table_name, recorded_date AS day, COLUMNS('^[^f]'),
        count(*) AS n_rows, count(DISTINCT t) AS n_versions
    FROM folded_panel t GROUP BY ALL
)
WHERE n_rows > 1
