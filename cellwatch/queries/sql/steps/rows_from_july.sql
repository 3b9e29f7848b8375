-- The loaded rows from the start of July 2021.
-- uses: loaded_rows
SELECT * FROM loaded_rows WHERE day >= '2021-07-01'
