-- The orders in the leading cells of the hundred highest scores.
-- uses: leading_cells_of_worst_order_scores, facts
WITH suspects AS (
    SELECT channel, place_1, place_2, val_1, val_2, day, max(mse_auto) AS mse_auto
    FROM leading_cells_of_worst_order_scores
    GROUP BY ALL
)
SELECT channel, val_1, val_2, day, mse_auto, order_id, idnt_comp_fact, total_price_ttc, risk
FROM suspects JOIN facts USING (day) LEFT JOIN (
    SELECT idnt_comp_fact, max(mtt_rk_12) AS risk
    FROM account_risk
    WHERE isfinite(mtt_rk_12)
    GROUP BY ALL
) USING (idnt_comp_fact)
WHERE vals[place_1] = val_1 AND vals[place_2] = val_2
