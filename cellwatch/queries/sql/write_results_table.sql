-- The published results of all series and models, without colliding rows.
-- uses: scores_of_loaded_rows, peer_scores
SELECT * FROM (
    SELECT
        day::TIMESTAMP AS recorded_date,
        coalesce(end_sales_context_sales_ch, '') AS end_sales_context_sales_ch,
        coalesce(concat_type_order, '') AS concat_type_order,
        coalesce(departement, '') AS departement,
        coalesce(logistics_delivery_mode, '') AS logistics_delivery_mode,
        coalesce(device_brand_label, '') AS device_brand_label,
        coalesce(departement_livraison, '') AS departement_livraison,
        [*COLUMNS('^fs_\d+$')] AS fs, [*COLUMNS('^fp_\d+$')] AS fp, mean_count, mean_price,
        [*COLUMNS('^fp_\d+_n$')] AS fp_n, [*COLUMNS('^fs_\d+_n$')] AS fs_n,
        mean_count_n, mean_price_n, mean_count_t, mean_price_t, mean_count_r, mean_price_r,
        coalesce(peers['var'], absent) AS model_var,
        coalesce(peers['expsm'], absent) AS model_expsm,
        coalesce(peers['rnn'], absent) AS model_rnn,
        coalesce(peers['gru'], absent) AS model_gru,
        coalesce(peers['stckgru'], absent) AS model_stckgru,
        coalesce(peers['lstm'], absent) AS model_lstm,
        coalesce(peers['stck'], absent) AS model_stck,
        mse_auto, mde_auto, mae_auto, r2s_auto, map_auto
    FROM scores_of_loaded_rows LEFT JOIN (
        SELECT sid, day, map(
            list(model_name ORDER BY model_name),
            list([mean_count_f, mean_price_f, mse, mde, mae, r2s, mape] ORDER BY model_name)
        ) AS peers
        FROM peer_scores
        GROUP BY ALL
    ) USING (sid, day), (SELECT repeat([NULL::DOUBLE], 7) AS absent)
)
QUALIFY count(*) OVER (PARTITION BY
    recorded_date, end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison
) = 1
