-- Each day's overall measures once all orders have arrived.
-- uses: daily_totals
SELECT * FROM daily_totals
