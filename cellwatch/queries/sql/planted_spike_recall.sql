-- Each planted spike's score against the alert threshold of the unchanged series.
-- uses: scores_of_loaded_rows, scores_of_spiked_rows
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    spike_percent, day, mse_before, mse_auto AS mse_after, threshold,
    mse_auto > threshold + 1e-9 AS detected,
    avg((mse_auto > threshold + 1e-9)::DOUBLE) OVER (PARTITION BY spike_percent) AS recall
FROM scores_of_spiked_rows, (
    SELECT list(mse_auto ORDER BY mse_auto)[ceil(99 * count(*) / 100)::BIGINT] AS threshold
    FROM scores_of_loaded_rows
    WHERE is_scored
)
WHERE day = spike_day
