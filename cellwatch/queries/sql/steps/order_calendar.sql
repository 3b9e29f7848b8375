-- Every day from the first order to the last.
-- uses: daily_totals
SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM daily_totals
