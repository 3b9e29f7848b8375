-- How orders and risk are stored changes no statistic.
-- uses: build_cell_daily_stats
SELECT * FROM build_cell_daily_stats
