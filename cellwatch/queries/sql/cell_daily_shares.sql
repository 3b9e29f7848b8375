-- Every panel cell's share of its day.
-- uses: facts, panel_pairs, daily_totals
SELECT
    channel, vals[place_1] AS val_1, vals[place_2] AS val_2, day,
    count(*) AS n_orders,
    count(*) / any_value(count_tot) AS count_share,
    sum(total_price_ttc)::DOUBLE / nullif(any_value(price_sum), 0) AS price_share
FROM facts JOIN daily_totals USING (day), panel_pairs
GROUP BY ALL
