-- Each scored series once per spike size, with its channels raised on its middle scored day.
-- uses: loaded_rows, scores_of_loaded_rows
WITH targets AS (
    SELECT sid, day AS spike_day, mse_auto AS mse_before
    FROM scores_of_loaded_rows
    WHERE is_scored
    QUALIFY row_number() OVER (PARTITION BY sid ORDER BY day)
        = (count(*) OVER (PARTITION BY sid) + 1) // 2
)
SELECT
    sid || spike_percent AS sid,
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    day, somme_bool, spike_percent, spike_day, mse_before,
    COLUMNS('^f[sp]_\d+$') * CASE WHEN day = spike_day THEN 1 + spike_percent / 100 ELSE 1 END
FROM loaded_rows JOIN targets USING (sid), (VALUES (10), (25), (50), (100)) sizes(spike_percent)
