-- The thirteen statistics of every monitored cell, per day and overall.
-- uses: risk_facts, monitored_pairs
SELECT
    family, grouping(day) = 0 AS is_daily, max(loaded_at) AS last_loaded_at,
    pair_id, val_1, val_2, day,
    count(*) AS count_tot,
    sum(price) AS price_sum,
    avg(price) AS price_avg,
    stddev_pop(price) AS price_std,
    stddev_pop(price) / nullif(avg(price), 0) AS price_rsd,
    min(price)::DECIMAL(38, 2) AS price_min,
    max(price)::DECIMAL(38, 2) AS price_max,
    sum(risk) AS frisk_tot_sum,
    sum(least(risk, 0)) FILTER (risk IS NOT NULL) AS frisk_tot_neg,
    sum(greatest(risk, 0)) AS frisk_tot_pos,
    avg(risk) AS frisk_tot_avg,
    avg(least(risk, 0)) FILTER (risk IS NOT NULL) AS frisk_avg_neg,
    avg(greatest(risk, 0)) AS frisk_avg_pos
FROM (
    SELECT *, vals[place_1] AS val_1, vals[place_2] AS val_2, total_price_ttc AS price
    FROM risk_facts, monitored_pairs
)
GROUP BY family, pair_id, val_1, val_2, ROLLUP (day)
