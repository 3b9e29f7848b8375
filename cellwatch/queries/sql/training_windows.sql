-- The windows of all series with their forecast targets.
-- uses: residual_windows_of_loaded_rows
SELECT * EXCLUDE (sid) FROM residual_windows_of_loaded_rows
