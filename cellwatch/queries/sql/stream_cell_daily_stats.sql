-- The daily statistics of every panel cell.
-- uses: merge_late_orders
SELECT * EXCLUDE (last_loaded_at) FROM merge_late_orders
