-- The loaded rows up to the end of July 2021.
-- uses: loaded_rows
SELECT * FROM loaded_rows WHERE day <= '2021-07-31'
