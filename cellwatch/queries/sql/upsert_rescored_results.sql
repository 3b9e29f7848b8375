-- The scores of two overlapping runs, the later one prevailing.
-- uses: scores_of_rows_to_july, scores_of_rows_from_july
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day, run_no,
    mean_count_r, mean_price_r, mean_count_f_ae, mean_price_f_ae,
    mse_auto, mde_auto, mae_auto, r2s_auto, map_auto, is_scored
FROM (
    SELECT 1 AS run_no, * FROM scores_of_rows_to_july
    UNION ALL
    SELECT 2, * FROM scores_of_rows_from_july
)
QUALIFY run_no = max(run_no) OVER (PARTITION BY sid, day)
