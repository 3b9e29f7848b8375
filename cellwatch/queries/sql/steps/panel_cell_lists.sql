-- The statistics of every panel cell as one list, per day and overall.
-- uses: cell_measures
SELECT is_daily, pair_id AS channel, val_1, val_2, day, [
    count_tot::DOUBLE, price_sum, price_avg, price_std, price_rsd, price_min, price_max,
    frisk_tot_sum, frisk_tot_neg, frisk_tot_pos, frisk_tot_avg, frisk_avg_neg, frisk_avg_pos
] AS stats
FROM cell_measures
WHERE family = 'panel'
