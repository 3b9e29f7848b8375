-- The loaded rows of the 200 best-covered series over the analysis period.
-- uses: loaded_rows
SELECT * FROM loaded_rows WHERE coverage_rank <= 200 AND day BETWEEN '2021-06-01' AND current_date
