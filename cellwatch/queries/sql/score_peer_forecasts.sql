-- The errors of the other models' forecasts.
-- uses: peer_scores
SELECT * EXCLUDE (sid) FROM peer_scores
