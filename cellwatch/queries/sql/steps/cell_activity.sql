-- The days with an order of every monitored cell.
-- uses: facts, monitored_pairs
SELECT
    family, pair_id, vals[place_1] AS val_1, vals[place_2] AS val_2,
    count(DISTINCT day)::INT AS active_days
FROM facts, monitored_pairs
GROUP BY ALL
