-- Every observed series day with its cells' measures relative to the whole day.
-- uses: widen_series_daily_stats, daily_totals
SELECT
    end_sales_context_sales_ch, concat_type_order, departement,
    logistics_delivery_mode, device_brand_label, departement_livraison, day,
    p1[2] / total AS p_sum_0, p2[2] / total AS p_sum_1, p3[2] / total AS p_sum_2,
    p4[2] / total AS p_sum_3, p5[2] / total AS p_sum_4, p6[2] / total AS p_sum_5,
    p7[2] / total AS p_sum_6, p8[2] / total AS p_sum_7, p9[2] / total AS p_sum_8,
    p10[2] / total AS p_sum_9, p11[2] / total AS p_sum_10, p12[2] / total AS p_sum_11,
    p1[3] / mean AS p_avg_0, p2[3] / mean AS p_avg_1, p3[3] / mean AS p_avg_2,
    p4[3] / mean AS p_avg_3, p5[3] / mean AS p_avg_4, p6[3] / mean AS p_avg_5,
    p7[3] / mean AS p_avg_6, p8[3] / mean AS p_avg_7, p9[3] / mean AS p_avg_8,
    p10[3] / mean AS p_avg_9, p11[3] / mean AS p_avg_10, p12[3] / mean AS p_avg_11,
    p1[7] / top AS p_max_0, p2[7] / top AS p_max_1, p3[7] / top AS p_max_2,
    p4[7] / top AS p_max_3, p5[7] / top AS p_max_4, p6[7] / top AS p_max_5,
    p7[7] / top AS p_max_6, p8[7] / top AS p_max_7, p9[7] / top AS p_max_8,
    p10[7] / top AS p_max_9, p11[7] / top AS p_max_10, p12[7] / top AS p_max_11,
    p1[1] / n AS c_tot_0, p2[1] / n AS c_tot_1, p3[1] / n AS c_tot_2,
    p4[1] / n AS c_tot_3, p5[1] / n AS c_tot_4, p6[1] / n AS c_tot_5,
    p7[1] / n AS c_tot_6, p8[1] / n AS c_tot_7, p9[1] / n AS c_tot_8,
    p10[1] / n AS c_tot_9, p11[1] / n AS c_tot_10, p12[1] / n AS c_tot_11
FROM widen_series_daily_stats LEFT JOIN (
    SELECT
        day, count_tot AS n,
        nullif(price_sum, 0) AS total, nullif(price_avg, 0) AS mean, nullif(price_max, 0) AS top
    FROM daily_totals
) USING (day)
