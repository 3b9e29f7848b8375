-- The exported scores, which read back unchanged.
-- uses: score_all_series
SELECT * FROM score_all_series
