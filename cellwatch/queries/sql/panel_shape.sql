-- The size of each stage of the model jobs.
-- uses: top_rows, decomposed_of_loaded_rows
WITH staged AS (
    SELECT 'all' AS stage, sid, day FROM loaded_rows
    UNION ALL
    SELECT 'top', sid, day FROM top_rows
    UNION ALL
    SELECT 'complete', sid, day FROM decomposed_of_loaded_rows
    WHERE mean_count_r + mean_price_r IS NOT NULL
)
SELECT
    stage, count(sid) AS n_rows, count(DISTINCT sid) AS n_series, count(DISTINCT day) AS n_days,
    count(*) FILTER (n > 1 AND n % 5 = 1) AS n_windows, n_rows = n_series * n_days AS is_dense
FROM (SELECT unnest(['all', 'top', 'complete']) AS stage)
LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY stage, sid) AS n FROM staged) USING (stage)
GROUP BY stage
