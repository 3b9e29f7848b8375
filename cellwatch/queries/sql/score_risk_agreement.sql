-- Mean risk per decile of the score.
-- uses: scores_of_recent_dense_rows, merge_late_orders, panel_pairs
WITH own_cells AS (
    SELECT
        sid, day, channel,
        (sid::JSON::VARCHAR[])[key_1] AS val_1, (sid::JSON::VARCHAR[])[key_2] AS val_2
    FROM scores_of_recent_dense_rows, panel_pairs
    WHERE is_scored
), risks AS (
    SELECT sid, day, avg(frisk_avg_pos) AS risk
    FROM own_cells JOIN merge_late_orders USING (channel, val_1, val_2, day)
    GROUP BY ALL
), ranked AS (
    SELECT mse_auto, risk, count(*) OVER () AS n, row_number() OVER (ORDER BY
        round(mse_auto, 9), day,
        end_sales_context_sales_ch NULLS LAST, concat_type_order NULLS LAST,
        departement NULLS LAST, logistics_delivery_mode NULLS LAST,
        device_brand_label NULLS LAST, departement_livraison NULLS LAST
    ) - 1 AS r
    FROM scores_of_recent_dense_rows JOIN risks USING (sid, day)
)
SELECT
    (1 + 10 * r // n)::INT AS decile,
    count(*) AS n_rows, avg(mse_auto) AS mean_mse, avg(risk) AS mean_risk
FROM ranked
GROUP BY ALL
