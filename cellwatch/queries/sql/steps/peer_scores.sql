-- The errors of the accepted forecasts of loaded series days.
-- uses: delivery_statuses, decomposed_of_loaded_rows
WITH paired AS (
    SELECT
        forecast.* EXCLUDE (forecast_id, status, mean_count_f, mean_price_f),
        coalesce(actual.mean_count_r, 0) AS mean_count_r,
        coalesce(actual.mean_price_r, 0) AS mean_price_r,
        mean_count_f, mean_price_f,
        actual.mean_count_r + actual.mean_price_r IS NOT NULL AS is_scored
    FROM delivery_statuses forecast JOIN decomposed_of_loaded_rows actual USING (sid, day)
    WHERE status = 'accepted'
)
SELECT
    * EXCLUDE (is_scored),
    ((mean_count_r - mean_count_f) ** 2 + (mean_price_r - mean_price_f) ** 2) / 2 AS mse,
    (abs(mean_count_r - mean_count_f) + abs(mean_price_r - mean_price_f)) / 2 AS mde,
    mde AS mae,
    CASE WHEN mean_count_r = mean_price_r THEN (mae = 0)::DOUBLE
        ELSE 1 - mse / ((mean_count_r - mean_price_r) / 2) ** 2
    END AS r2s,
    (abs(mean_count_r - mean_count_f) / greatest(abs(mean_count_r), 2 ** -52)
        + abs(mean_price_r - mean_price_f) / greatest(abs(mean_price_r), 2 ** -52)) / 2 AS mape,
    is_scored
FROM paired
