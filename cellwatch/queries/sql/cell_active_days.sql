-- The days with an order of every cell of the kept pairs.
-- uses: cell_activity
SELECT * EXCLUDE (family) FROM cell_activity WHERE family = 'kept'
