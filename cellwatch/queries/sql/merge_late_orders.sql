-- The daily statistics of every panel cell, with its latest load.
-- uses: cell_measures
SELECT pair_id AS channel, * EXCLUDE (family, is_daily, last_loaded_at, pair_id), last_loaded_at
FROM cell_measures
WHERE family = 'panel' AND is_daily
