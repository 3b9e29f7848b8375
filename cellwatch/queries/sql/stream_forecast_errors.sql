-- Each other model's errors per day.
-- uses: peer_scores
SELECT
    model_name, day, count(*) AS n_series,
    avg(mse) AS mean_mse, avg(mae) AS mean_mae, max(mse) AS max_mse
FROM peer_scores
WHERE is_scored
GROUP BY ALL
