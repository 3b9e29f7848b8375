-- The rows scored by the production model.
-- uses: model_scores_of_input_rows
SELECT * EXCLUDE (model_name) FROM model_scores_of_input_rows WHERE model_name = 'production'
