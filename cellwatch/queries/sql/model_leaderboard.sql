-- The other models against the autoencoder.
-- uses: scores_of_loaded_rows, peer_scores
SELECT
    model_name,
    row_number() OVER (ORDER BY round(avg(mse), 9), model_name)::INT AS model_rank,
    count(*) AS n_rows, avg(mse) AS mean_mse, median(mse) AS median_mse, avg(mae) AS mean_mae,
    avg(mse_auto) AS auto_mean_mse, count(*) FILTER (mse < mse_auto - 1e-9) AS n_wins
FROM peer_scores JOIN scores_of_loaded_rows own USING (sid, day)
WHERE own.is_scored
GROUP BY model_name
