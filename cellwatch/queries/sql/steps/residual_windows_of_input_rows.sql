-- Each series' residuals in five-row windows that a sixth row follows.
-- uses: decomposed_of_input_rows
WITH filled AS (
    SELECT *, [coalesce(mean_count_r, 0), coalesce(mean_price_r, 0)] AS y
    FROM decomposed_of_input_rows
), blocks AS (
    SELECT sid, pos // 5 AS window_id, min(day) AS start_day, list(y ORDER BY pos) AS x
    FROM filled
    GROUP BY ALL
)
SELECT
    blocks.sid, end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    window_id, start_day, day AS target_day, x, y
FROM blocks JOIN filled ON blocks.sid = filled.sid AND pos = 5 * window_id + 5
