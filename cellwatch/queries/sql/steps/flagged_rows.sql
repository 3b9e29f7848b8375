-- The scored rows above the exact 99th percentile of all scores.
-- uses: scores_of_loaded_rows
SELECT *
FROM scores_of_loaded_rows, (
    SELECT list(mse_auto ORDER BY mse_auto)[ceil(99 * count(*) / 100)::BIGINT] AS threshold
    FROM scores_of_loaded_rows
    WHERE is_scored
)
WHERE is_scored AND mse_auto > threshold + 1e-9
