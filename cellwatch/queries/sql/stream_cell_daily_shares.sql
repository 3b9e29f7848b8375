-- Every panel cell's share of its day once all orders have arrived.
-- uses: cell_daily_shares
SELECT * FROM cell_daily_shares
