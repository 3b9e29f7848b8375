-- The daily statistics of the kept pairs' cells on the three days with the most orders.
-- uses: build_cell_daily_stats, daily_totals
SELECT *
FROM build_cell_daily_stats
WHERE day IN (
    SELECT day FROM daily_totals WHERE day IS NOT NULL ORDER BY count_tot DESC, day LIMIT 3
)
