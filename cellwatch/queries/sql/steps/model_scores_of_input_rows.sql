-- The decomposed rows with each saved model's reconstruction and errors.
-- uses: decomposed_of_input_rows, network_states_of_input_rows
WITH predicted AS (
    SELECT
        model.model_name,
        own.* REPLACE (
            coalesce(mean_count_r, 0) AS mean_count_r, coalesce(mean_price_r, 0) AS mean_price_r
        ),
        coalesce(h[1], 0) AS mean_count_f_ae,
        coalesce(h[2], 0) AS mean_price_f_ae,
        h IS NOT NULL AS is_covered,
        is_covered AND own.mean_count_r + own.mean_price_r IS NOT NULL AS is_scored
    FROM decomposed_of_input_rows own
    JOIN (SELECT DISTINCT model_name FROM model_weights) model ON true
    LEFT JOIN network_states_of_input_rows state
        ON state.model_name = model.model_name AND state.sid = own.sid
        AND window_id = pos // 5 AND step = pos % 5 + 6
)
SELECT
    *,
    abs(mean_count_r - mean_count_f_ae) AS count_error,
    abs(mean_price_r - mean_price_f_ae) AS price_error,
    (count_error ** 2 + price_error ** 2) / 2 AS mse_auto,
    (count_error + price_error) / 2 AS mde_auto,
    mde_auto AS mae_auto,
    CASE WHEN mean_count_r = mean_price_r THEN (mae_auto = 0)::DOUBLE
        ELSE 1 - mse_auto / ((mean_count_r - mean_price_r) / 2) ** 2
    END AS r2s_auto,
    (count_error / greatest(abs(mean_count_r), 2 ** -52)
        + price_error / greatest(abs(mean_price_r), 2 ** -52)) / 2 AS map_auto
FROM predicted
