-- Each series' runs of consecutive flagged days.
-- uses: flagged_rows
WITH marked AS (
    SELECT *, lag(day) OVER (PARTITION BY sid ORDER BY day) IS DISTINCT FROM day - 1 AS starts
    FROM flagged_rows
), runs AS (
    SELECT *, max(day) FILTER (starts) OVER (PARTITION BY sid ORDER BY day) AS start_day
    FROM marked
)
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison,
    start_day, max(day) AS end_day, count(*)::INT AS n_days,
    first(day ORDER BY round(mse_auto, 9) DESC, day) AS peak_day,
    first(mse_auto ORDER BY round(mse_auto, 9) DESC, day) AS peak_mse,
    sum(mse_auto) AS total_mse
FROM runs
GROUP BY ALL
