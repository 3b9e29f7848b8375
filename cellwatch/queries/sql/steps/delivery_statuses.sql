-- Every delivered forecast, cleaned, with its status.
-- uses: folded_forecasts
WITH cleaned AS (
    SELECT
        * EXCLUDE (recorded_date, model_name, mean_count_f, mean_price_f),
        CASE WHEN regexp_full_match(recorded_date, ' *(\d\d/\d\d/\d{4}|\d{4}-\d\d-\d\d) *')
            THEN try_strptime(trim(recorded_date, ' '), ['%d/%m/%Y', '%Y-%m-%d'])::DATE
        END AS day,
        lower(trim(model_name, ' ')) AS model_name,
        if(isfinite(mean_count_f), mean_count_f, NULL) AS mean_count_f,
        if(isfinite(mean_price_f), mean_price_f, NULL) AS mean_price_f
    FROM folded_forecasts
), checked AS (
    SELECT *, CASE
        WHEN day IS NULL THEN 'bad_date'
        WHEN coalesce(model_name, '')
            NOT IN ('var', 'expsm', 'rnn', 'gru', 'stckgru', 'lstm', 'stck') THEN 'bad_model'
        WHEN mean_count_f IS NULL OR mean_price_f IS NULL THEN 'bad_value'
    END AS fault
    FROM cleaned
)
SELECT * EXCLUDE (fault), CASE
    WHEN fault IS NOT NULL THEN fault
    WHEN forecast_id < max(forecast_id) OVER (PARTITION BY sid, day, model_name, fault)
        THEN 'superseded'
    ELSE 'accepted'
END AS status
FROM checked
