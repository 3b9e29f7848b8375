-- The scores once all panel rows have arrived.
-- uses: score_all_series
SELECT * FROM score_all_series
