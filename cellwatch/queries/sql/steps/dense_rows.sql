-- The best-covered series of the orders on every calendar day, with their channels.
-- uses: facts, cell_activity, cell_daily_shares, order_calendar
WITH own_cells AS (
    SELECT DISTINCT
        sid, end_sales_context_sales_ch, concat_type_order, departement,
        logistics_delivery_mode, device_brand_label, departement_livraison,
        channel, vals[place_1] AS val_1, vals[place_2] AS val_2
    FROM facts, panel_pairs
), coverage AS (
    SELECT
        own_cells.* EXCLUDE (channel, val_1, val_2),
        count(nullif(active_days, 0))::INT AS somme_bool, sum(active_days) AS total
    FROM own_cells
    LEFT JOIN (SELECT pair_id AS channel, * FROM cell_activity WHERE family = 'panel')
        USING (channel, val_1, val_2)
    GROUP BY ALL
), chosen AS (
    SELECT * EXCLUDE (total)
    FROM coverage
    ORDER BY
        total / nullif(somme_bool, 0) / 367 DESC NULLS LAST,
        end_sales_context_sales_ch NULLS LAST, concat_type_order NULLS LAST,
        departement NULLS LAST, logistics_delivery_mode NULLS LAST,
        device_brand_label NULLS LAST, departement_livraison NULLS LAST
    LIMIT 200
), listed AS (
    SELECT
        chosen.*, day,
        list(coalesce(count_share, 0) ORDER BY channel) AS fs,
        list(if(n_orders IS NULL, 0, price_share) ORDER BY channel) AS fp
    FROM chosen JOIN own_cells USING (sid) JOIN order_calendar ON true
    LEFT JOIN cell_daily_shares USING (channel, val_1, val_2, day)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (fs, fp),
    fs[1] AS fs_0, fs[2] AS fs_1, fs[3] AS fs_2, fs[4] AS fs_3, fs[5] AS fs_4, fs[6] AS fs_5,
    fs[7] AS fs_6, fs[8] AS fs_7, fs[9] AS fs_8, fs[10] AS fs_9, fs[11] AS fs_10, fs[12] AS fs_11,
    fp[1] AS fp_0, fp[2] AS fp_1, fp[3] AS fp_2, fp[4] AS fp_3, fp[5] AS fp_4, fp[6] AS fp_5,
    fp[7] AS fp_6, fp[8] AS fp_7, fp[9] AS fp_8, fp[10] AS fp_9, fp[11] AS fp_10, fp[12] AS fp_11
FROM listed
