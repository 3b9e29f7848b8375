-- The dense panel over the analysis period.
-- uses: dense_rows
SELECT * FROM dense_rows WHERE day BETWEEN '2021-06-01' AND current_date
