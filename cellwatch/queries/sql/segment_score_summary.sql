-- Scores and alerts by month for every value of each key dimension.
-- uses: scores_of_loaded_rows, flagged_rows
WITH segments AS (
    SELECT
        sid, day, mse_auto, threshold,
        unnest([
            'end_sales_context_sales_ch', 'concat_type_order', 'departement',
            'logistics_delivery_mode', 'device_brand_label', 'departement_livraison'
        ]) AS dimension,
        unnest(sid::JSON::VARCHAR[]) AS dimension_value
    FROM scores_of_loaded_rows
    LEFT JOIN (SELECT sid, day, threshold FROM flagged_rows) USING (sid, day)
    WHERE is_scored
)
SELECT
    dimension, dimension_value, date_trunc('month', day)::DATE AS month_start,
    count(*) AS n_scored, count(DISTINCT sid) AS n_series, count(threshold) AS n_flagged,
    avg(mse_auto) AS mean_mse, max(mse_auto) AS max_mse
FROM segments
GROUP BY ALL
