-- The statistics of every cell of the kept pairs.
-- uses: cell_measures
SELECT * EXCLUDE (family, is_daily, last_loaded_at, day)
FROM cell_measures
WHERE family = 'kept' AND NOT is_daily
